"""Operators on documents against plain Python versions, on rows made up for the tests."""

import zlib
import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbook.llm import (language_ratio, line_runs, near_duplicates, packing, piece_codec,
                          quality_model, repeated_passages)
from reelbook.llm.components import connected_components
from reelbook.llm.corpus import tokenizer_file

WORDS = [f"w{i}" for i in range(400)]


def texts():
    """Null, empty and blank texts, copies, near copies, shared passages, loops, one long text."""
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.choice([12, 60, 150]))) for _ in range(25)]
    passage = " ".join(rng.choices(WORDS, k=50))
    near = base[3].split()
    near[5] = "other"
    out = [None, "", " \n\t ", "one", "Line of text\nline of TEXT \nshort\n\nÉtude À é\x0bend", *base, base[0],
           base[0], " ".join(near), base[7].upper(), passage + " tail " + base[8], base[9] + "\n" + passage,
           "again and " * 60, base[10] + "\n" + base[11], base[11] + "\nshort", "x" * 30_000,
           " ".join(rng.choices(WORDS, k=9_000)), "a\xa0b  c▁d <|endoftext|> 漢字 😀"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", "clash", "clash") for i, t in texts()]
    rows += [rows[8], (None, "no id here", None, None, None, None)]  # a repeated row, and one without an id
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, version string, kept string")


def rows_of(frame):
    return collections.Counter(tuple(r) for r in frame.collect())


def all_rows():
    rows = texts()
    return [*rows, rows[8], (None, "no id here")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_codec_matches_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    want = collections.Counter()
    for i, t in all_rows():
        ids = library.encode(t or "", add_eos=True)
        want[i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))] += 1
    assert rows_of(piece_codec.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))) == want


def test_piece_codec_on_random_strings():
    coder = piece_codec.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(3)
    for _ in range(3_000):
        text = "".join(rng.choices(list(" \n\tabcthe<>/s0x▁é漢字😀\r\xa0ABnin"), k=rng.randint(0, 30)))
        assert coder.encode(text) == coder.library.encode(text), repr(text)


def test_packing_holds_every_token_once(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), tokens=256).collect()
    want = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in all_rows())
    assert sum(r.length for r in packed) == want
    ends = collections.defaultdict(list)
    for r in packed:
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    for places in ends.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= 256
        assert all(a[1] == b[0] for a, b in zip(places, places[1:]))
    assert len(ends) <= len(packing.best_fit(np.array([r.length for r in packed]), 256))


def test_swaps_empty_a_sequence_that_best_fit_leaves():
    lengths = np.array([6, 2, 7, 2, 3])  # 20 of 2 x 10, once the 3 and a 2 change places
    bins = packing.empty_by_swaps([[0, 1], [2, 3], [4]], lengths, 10)
    assert sorted(map(sorted, bins)) == [[0, 1, 3], [2, 4]]


def test_packing_of_random_lengths():
    rng = np.random.default_rng(6)
    for _ in range(50):
        lengths = rng.integers(1, 100, size=rng.integers(1, 200))
        first = packing.best_fit(lengths, 100)
        bins = packing.empty_by_swaps(first, lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert -(-lengths.sum() // 100) <= len(bins) <= len(first)
        assert all(0 < lengths[b].sum() <= 100 for b in bins)


def test_line_dedup_matches_python(docs):
    gaps = " \t\n\x0b\x0c\r"
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(gaps))
    owners = {}
    for i, t in all_rows():
        for line in (t or "").split("\n"):
            if i is not None:
                owners[key(line)] = min(i, owners.get(key(line), i))
    want = collections.Counter()
    for i, t in all_rows():
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or owners[key(x)] == i]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert rows_of(line_runs.dedup_lines(docs).select("doc", "n_lines", "n_dropped", "kept")) == want


def test_repeated_passages_match_python(docs):
    window = 35
    split = [(i, (t or "").encode().split()) for i, t in all_rows()]
    seen = collections.Counter(tuple(w[k:k + window]) for _, w in split for k in range(len(w) - window + 1))
    want = collections.Counter()
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k:k + window])] > 1:
                gone.update(range(k, k + window))
        want[i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    assert rows_of(repeated_passages.drop_repeated_passages(docs).select("doc", "n_words", "n_removed", "kept")) == want


def test_common_keys_are_counted_by_grouping(docs, monkeypatch):
    whole = rows_of(repeated_passages.drop_repeated_passages(docs).select("doc", "n_removed"))
    monkeypatch.setattr(repeated_passages, "SHARD_RUNS", 1)
    assert rows_of(repeated_passages.drop_repeated_passages(docs).select("doc", "n_removed")) == whole


def test_near_duplicates_match_all_pairs(docs):
    width, percent = 3, 85
    sets = {}
    for n, (_, t) in enumerate(all_rows()):
        words = (t or "").encode().lower().split()
        sets[n] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}
    group = {n: n for n in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = {n: new if g == old else g for n, g in group.items()}
    ids = [i for i, _ in all_rows()]
    least = {g: min((ids[n] for n in group if group[n] == g and ids[n] is not None), default=None) for g in group.values()}
    want = collections.Counter((ids[n], len(sets[n]), least[group[n]], ids[n] == least[group[n]]) for n in sets)
    assert rows_of(near_duplicates.near_duplicates(docs, width, percent).drop("version")) == want


def test_near_copies_of_middle_length_are_found(spark):
    """At these lengths often only one of two copies has a shingle for every register."""
    rng = random.Random(11)
    rows = []
    for i in range(0, 300, 2):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(500, 1000))]
        copy = list(words)
        for k in range(13, len(words) - 13, 28):  # each changes three shingles: over 80 % stay shared
            copy[k] = "other"
        rows += [(i, " ".join(words)), (i + 1, " ".join(copy))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i, _ in rows}


def test_rows_without_an_id_link_their_near_copies(spark):
    words = [f"w{k}" for k in range(200)]
    first, second, third = (" ".join("other" if k % 10 == 5 and k < end else w for k, w in enumerate(words))
                            for end in (0, 60, 120))  # only neighbours are 80 % similar
    apart = " ".join(reversed(words))
    near = apart.replace("w100 ", "other ")
    rows = [(0, first), (None, second), (None, second), (2, third), (3, apart), (None, near), (4, near)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert rows_of(found.select("doc_id", "component_id", "kept")) == collections.Counter(
        [(0, 0, True), (None, 0, False), (None, 0, False), (2, 0, False), (3, 3, True), (None, 3, False), (4, 3, False)])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_word_rules_match_python(docs):
    want = collections.Counter()
    for i, t in all_rows():
        words = (t or "").encode().split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        want[i, len(words), sum(len(w.decode()) for w in words), sum((t or "").count(c) for c in "#*$%&|<>"),
             len(lines) - len(set(lines)), len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)] += 1
    got = language_ratio.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows_of(got) == want


def test_quality_model_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.query_quality_scores(spark, sf001).filter("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    assert quality_model.train(docs, labels.limit(0)).scores([""])[0] == pytest.approx(0.5, abs=0.01)


def test_sum_of_squares_identity():
    rng = np.random.default_rng(2)
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    inputs, x = np.array([3, 9, 20, 41]), rng.normal(size=4)
    pairs = sum(model.factors[inputs[a]] @ model.factors[inputs[b]] * x[a] * x[b] for a in range(4) for b in range(a))
    assert model.margins([(inputs, x)])[0] == pytest.approx(0.3 + model.linear[inputs] @ x + pairs)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    tokenizer, pieces = tokenizer_file("word_bpe_49k.json"), tokenizer_file("piece_bpe_32k.model")
    for frame in (packing.pack_documents(none, tokenizer), piece_codec.encode_documents(none, pieces),
                  line_runs.dedup_lines(none), repeated_passages.drop_repeated_passages(none),
                  near_duplicates.near_duplicates(none), language_ratio.judge_documents(none)):
        assert frame.count() == 0
    assert os.environ["TOKENIZER_DIR"] in tokenizer


def test_pieces_hold_the_tokenizers_ids(spark):
    """Texts made up for the test; the last ones join or split in unusual ways."""
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    texts = ["One two, three. ONE two ... it's 'S, a.\nb,. c ", None, "", "J̌, İ. ΑΣ, é É.",
             "<|endoftext|> a, B", "word, " * 700, "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, packing.token_pieces(docs, path, tokens=100).collect()))
    want = []
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 100)):
            part = np.array(ids[at:at + 100], dtype="<u4")
            want.append((doc, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert got == want


def test_encoder_equals_the_tokenizer_on_random_characters():
    """Marks, spaces of all kinds, letters that compose, and characters not yet assigned."""
    path = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = packing.TokenEncoder(path), packing.Tokenizer.from_file(path)
    rng = random.Random(3)
    ascii_only = "aAbtheSTING''  \n\t\r\x0b\x0c\x1c\x1f\x7f\x00019.,!?-_"
    for letters in (ascii_only, ascii_only + "\x85\xa0ée\u0301ΑΣςİßǅⅫ中か\u3099😀\u200b\u2003\u1c89\U000107bb"):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randint(0, 25)))
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text) == np.array(ids, dtype="<u4").tobytes(), repr(text)
