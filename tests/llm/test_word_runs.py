"""Periodic runs against a plain search, on texts made up for the test."""

import hashlib
import random

import numpy as np

from reelbook.llm import word_runs


def plain_runs(words):
    """Every maximal periodic stretch, by trying all periods at all places."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i + q
            while end < n and words[end] == words[end - q]:
                end += 1
            stretch = words[i:end]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q))
            if end - i >= max(6, 4 * q) and not smaller:
                found.append((i, end - i, q))
            i = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(5)
    for _ in range(400):
        letters = "abc"[:rng.randint(1, 3)]
        text = []
        while len(text) < rng.randint(0, 90):
            part = rng.choices(letters, k=rng.randint(1, 9))
            text += part * rng.choice([1, 1, 2, 4, 5, 9])
            text = text[:len(text) - rng.randint(0, 2)]
        yield text


def test_runs_equal_a_plain_search():
    for words in made_up_texts():
        symbols = np.array([ord(w) for w in words], dtype=np.int64)
        assert [tuple(r) for r in word_runs.periodic_runs(symbols).tolist()] == plain_runs(words), words


def test_collapsed_documents(spark, monkeypatch):
    monkeypatch.setattr(word_runs, "WORDS_AT_ONCE", 300)
    texts = [" ".join(t) for t in made_up_texts()]
    texts += [None, "", " \n\t", "é x " * 7, "A a " * 9, "\x0b".join("xyxyxyxyz"), "w " * 3000 + "end"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], None), (None, "b " * 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(map(tuple, word_runs.run_digests(docs).collect()), key=str)
    want = []
    for doc, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 3000, 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        want.append((doc, len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                     sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)),
                     sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert got == sorted(want, key=str)
    assert word_runs.run_digests(docs.limit(0)).count() == 0
