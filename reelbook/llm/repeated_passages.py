"""Removing passages that occur more than once in the corpus.

A passage counts from 35 words. Each window of that length belongs to the smallest hash of
the eight-word groups inside it, so equal windows share that key wherever they stand, and
neighbouring windows mostly share it too: a text falls into short runs of windows. Only
runs whose key occurs again can hold a repeated window. They are dealt by key to shards,
and each shard looks its windows up in an index of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.corpus import carried, table
from reelbook.llm.fm_index import FmIndex
from reelbook.session import materialize

WINDOW = 35
GROUP = 8
SHARD_RUNS = 10_000  # runs per shard on average; a key with more is counted by grouping
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, number of windows, key) of each run of neighbouring windows with one key.

    A run ends where the key stands at another place, so equal windows lie in different runs.
    """
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    size = min(GROUP, window)
    groups = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        groups = (groups ^ hashes[k:k + len(groups)]) * _ODD
        groups ^= groups >> np.uint64(31)
    views = np.lib.stride_tricks.sliding_window_view(groups, window - size + 1)
    places = views.argmin(axis=1) + np.arange(len(views))  # first place of the smallest
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return starts, np.diff(starts, append=len(views)), groups[places[starts]].view(np.int64)


def _runs(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [window_runs(word_hashes(t.encode().split()), window) for t in batch["text"]]
            start, count, key = (np.concatenate(x) for x in zip(*found, strict=True))
            versions = np.repeat(batch["version"].to_numpy(), [len(s) for s, _, _ in found])
            yield pd.DataFrame({"version": versions, "start": start, "count": count, "key": key})

    return texts.mapInPandas(run, "version binary, start int, count int, key long")


def _run_words(texts: DataFrame, window: int) -> DataFrame:
    """Per marked run its words, as 32-bit hashes, and their digest."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for version, text, runs in zip(batch["version"], batch["text"], batch["runs"], strict=True):
                words = word_hashes(text.encode().split()).astype("<u4")
                for r in runs:
                    part = words[r["start"]:r["start"] + r["count"] + window - 1].tobytes()
                    rows.append((version, r["start"], r["count"], r["key"],
                                 xxhash.xxh3_128_digest(part), part))
            yield pd.DataFrame(rows, columns=["version", "start", "count", "key", "digest", "words"])

    return texts.mapInPandas(run, "version binary, start int, count int, key long, "
                                  "digest binary, words binary")


def _index_shard(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """(digest, at) of the windows that occur twice among the runs of one shard."""
    between = np.array([1 << 32])  # larger than any word's hash: no window reaches over it
    parts = [np.append(np.frombuffer(w, "<u4").astype(np.int64), between) for w in shard["words"]]
    sizes = np.fromiter(map(len, parts), np.int64)
    firsts = np.cumsum(sizes) - sizes
    index = FmIndex(np.concatenate(parts), window)
    counts = sizes - window
    owner = np.repeat(np.arange(len(parts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = index.repeated(firsts[owner] + at, window)
    owner = np.searchsorted(firsts, found, side="right") - 1
    return pd.DataFrame({"digest": shard["digest"].to_numpy()[owner], "at": found - firsts[owner]})


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(version, starts): first words of the windows of ``texts`` that occur again.

    Rows of one version are one text here.
    """
    runs = materialize(_runs(texts, window), "runs")
    place = F.xxhash64("version", "start")
    again = (runs.groupBy("key").agg(F.min(place).alias("one"), F.max(place).alias("other"))
             .filter("one != other").select("key"))
    marked = (runs.join(again, "key", "left_semi").groupBy("version")
              .agg(F.collect_set(F.struct("start", "count", "key")).alias("runs")))
    once = (texts.join(marked, "version").groupBy("version")
            .agg(F.first("text").alias("text"), F.first("runs").alias("runs")))
    placed = materialize(_run_words(once, window), "run-words")
    distinct = materialize(placed.groupBy("digest").agg(
        F.first("key").alias("key"), F.first("count").alias("count"), F.first("words").alias("words"),
        F.count("*").alias("times")), "distinct-runs")
    whole = distinct.filter("times > 1").select(
        "digest", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("at"))

    large = distinct.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > SHARD_RUNS).select("key")
    windows = distinct.join(large, "key", "left_semi").select(
        "digest", F.expr(f"""inline(transform(sequence(0, count - 1), i -> struct(
            i AS at, substring(words, 4 * i + 1, {4 * window}) AS window)))"""))
    common = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    counted = windows.join(common, "window", "left_semi").select("digest", "at")

    shards = max(1, distinct.count() // SHARD_RUNS)
    indexed = (distinct.join(large, "key", "left_anti")
               .withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
               .select("shard", "digest", "words").groupBy("shard")
               .applyInPandas(lambda shard: _index_shard(shard, window), "digest binary, at int"))
    found = (whole.union(counted).union(indexed).groupBy("digest")
             .agg(F.collect_set("at").alias("at")))
    return (placed.select("version", "start", "digest").join(found, "digest")
            .select("version", F.expr("transform(at, i -> start + i)").alias("starts"))
            .groupBy("version").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents as carried, plus n_words, n_removed and ``kept`` (words joined by one space).

    Every word goes that lies in a window of ``window`` words found anywhere else, also in
    the same document; windows are judged on the input. A text that occurs twice loses
    everything if it has that many words. Null text has no words; texts shorter than a
    window lose nothing.
    """
    whole = carried(docs).withColumn("version", F.unhex(F.md5(F.col("text").cast("binary"))))
    copied = whole.groupBy("version").agg(F.count("*").alias("copies")).filter("copies > 1")
    found = copied.join(repeated_windows(whole.select("version", "text"), window), "version", "full")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def without(text: pd.Series, copies: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for t, c, s in zip(text, copies, starts, strict=True):
            words = t.encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            if c > 1 and len(words) >= window:
                gone[0] = 1
            elif s is not None:
                np.add.at(gone, s, 1)
                np.add.at(gone, np.asarray(s) + window, -1)
            stay = np.cumsum(gone)[:-1] == 0
            kept = [w for w, k in zip(words, stay, strict=True) if k]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return (whole.join(found, "version", "left")
            .select("row", "doc", without("text", F.coalesce("copies", F.lit(1)), "starts").alias("out"))
            .select("row", "doc", "out.*"))


def query_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        F.col("doc").alias("doc_id"), "n_words", "n_removed",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
