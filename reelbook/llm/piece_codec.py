"""SentencePiece byte-pair encoding by a prefix table, and decoding.

Every prefix of a string has an encoding of its own, and that encoding's last token is
unique. So one pass can store, for each prefix, only that last token: of the vocabulary
pieces that end here (found by an Aho-Corasick automaton) it is the one whose encoding
with the last token before it is exactly the pair. Reading the table from the end gives
the ids. Time is linear in the text, also for very long strings without a space.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from reelbook.llm.corpus import carried, table, tokenizer_file

SPACE = "▁"  # how the vocabulary writes a space
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000


class PieceEncoder:
    """Encodes text with a SentencePiece BPE model of identity normalisation.

    No piece holds a space after another character, so text may be cut before each run of
    spaces and each unit encoded alone; frequent units are remembered.
    """

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        reserved = {i for i in range(size) if self.library.is_control(i)
                    or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if i not in reserved}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces with inner spaces are not supported")
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.free_lines = not any("\n" in p for p in self.ids)
        self.runs = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = _Words(self._unit)

    def _merged(self, text: str) -> list[str]:
        """``text`` by repeated merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            options = [(-self.scores[m], i) for i in range(len(parts) - 1)
                       if (m := parts[i] + parts[i + 1]) in self.scores]
            if not options:
                break
            _, i = min(options)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the encoding of left + right is exactly these two tokens."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        found = self._merged(left + right) == ([left, right] if left else [right])
        self.pairs[left, right] = found
        return found

    def _unit(self, unit: str) -> tuple[int, ...]:
        last = [""] * (len(unit) + 1)  # last[n]: last token of the first n characters
        pairs = self.pairs
        for end, token in self.automaton.iter(unit):
            end += 1
            if last[end]:
                continue
            start = end - len(token)
            left = last[start]
            if start and not left:
                left = last[start] = unit[start - 1]  # a character outside the vocabulary
            fits = pairs.get((left, token))
            if fits or fits is None and self._compatible(left, token):
                last[end] = token
        ids, end = [], len(unit)
        while end:
            token = last[end] or unit[end - 1]
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids += [self.byte_ids[b] for b in reversed(token.encode())]
            end -= len(token)
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of ``text`` without any begin or end id."""
        if not text:
            return []
        # A line feed never merges, so a word after one is a unit without a space.
        units = text.replace("\n", " \n").split(" ") if self.free_lines else [""]
        if "" in units or SPACE in text:  # runs of spaces
            whole = (SPACE + text).replace(" ", SPACE)
            return list(chain.from_iterable(map(self._unit, self.runs.findall(whole))))
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return list(chain.from_iterable(map(self.words.__getitem__, units)))


class _Words(dict):
    """Ids by word, filled on first use."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = self.encode(word if word[0] == "\n" else SPACE + word)
        return ids


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, with the words it remembers."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    Ids end with the model's end id; null text counts as empty and gives that id alone.
    The digests are of the decimal ids joined by one space and of the decoded text in
    UTF-8. Repeated rows give repeated results. The texts stay where they are: no shuffle.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _encoder(model_file)
        end = coder.library.eos_id()
        written = [str(i) for i in range(coder.library.get_piece_size())]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = [*coder.encode(text), end]
                joined = " ".join(itemgetter(*ids)(written)) if len(ids) > 1 else written[end]
                rows.append((len(ids), sha(joined), sha(coder.library.decode(ids))))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.assign(doc_id=batch["doc"].to_numpy())[
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]]

    return carried(docs).select("doc", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def query_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_documents(table(spark, tables_dir, "documents"),
                            tokenizer_file("piece_bpe_32k.model"))
