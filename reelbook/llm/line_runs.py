"""Dropping lines that an earlier document already has.

The hashes of all lines seen so far lie in sorted runs, each with the document that holds
the line first. A new batch of documents is anti-joined with the runs, its new hashes
become a run of the first level, and when a level holds ``fan_in`` runs they are merged
into one of the next level. So a batch reads few runs, and a hash is rewritten only once
per level.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.corpus import WORD_GAPS, carried, table
from reelbook.session import materialize

SHORTEST_KEY = 10
SHORT_LINE = 0  # stands for the hash of a line too short to drop
BATCHES = 4
FAN_IN = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Levelled runs of (h1, h2, owner): 128 bits of a line's key and its first document."""

    def __init__(self, fan_in: int = FAN_IN):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Adds the keys of ``lines`` (h1, h2, doc) that no run holds yet."""
        first = lines.groupBy("h1", "h2").agg(F.min("doc").alias("owner"))
        before = self.all()
        if before is not None:
            first = first.join(before.select("h1", "h2"), ["h1", "h2"], "left_anti")
        self._store(first, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(materialize(run.sortWithinPartitions("h1", "h2"), "line-run"))
        if len(self.levels[level]) == self.fan_in:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._store(merged.repartition("h1", "h2"), level + 1)


def line_hashes(text: str = "text"):
    """Per line: (h1, h2) of its key, null where the key is shorter than ten characters.

    The key is the line without white space at its ends, with A-Z in lower case.
    """
    def of(line):
        key = F.translate(F.btrim(line, F.lit(WORD_GAPS)), _UPPER, _LOWER)
        return F.when(F.length(key) >= SHORTEST_KEY,
                      F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))
    return F.transform(F.split(F.col(text), "\n", -1), of)


def dedup_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Documents as carried, plus n_lines, n_dropped and ``kept`` (the text that stays).

    Of each key found in several documents, only the smallest doc_id keeps its lines, all
    of them; short lines always stay. Batches follow doc_id, so the first document to
    bring a key is the smallest. Null or empty text is one empty line. Rows that share a
    doc_id are one document; rows without a doc_id neither lose nor claim lines.
    """
    carried_docs = carried(docs).withColumn("hashes", line_hashes())
    lines = (carried_docs.filter(F.col("doc").isNotNull())
             .select("doc", F.explode(F.array_distinct("hashes")).alias("key"))
             .filter(F.col("key").isNotNull()).select("doc", "key.h1", "key.h2"))
    lines = materialize(lines, "lines")
    cuts = lines.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(c) for c in cuts}), None]
    runs = LineRuns()
    for low, high in zip(edges, edges[1:], strict=False):
        batch = lines
        if low is not None:
            batch = batch.filter(F.col("doc") > low)
        if high is not None:
            batch = batch.filter(F.col("doc") <= high)
        runs.add(batch)
    dropped = (lines.join(runs.all(), ["h1", "h2"]).filter(F.col("doc") != F.col("owner"))
               .groupBy("doc").agg(F.collect_set("h1").alias("gone")))

    @F.pandas_udf("n_dropped long, kept string")
    def without(text: pd.Series, hashes: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for t, h, g in zip(text, hashes, gone, strict=True):
            if g is None:
                rows.append((0, t))
                continue
            stay = ~np.isin(h, g) | (np.asarray(h) == SHORT_LINE)
            kept = [line for line, s in zip(t.split("\n"), stay, strict=True) if s]
            rows.append((len(stay) - len(kept), "\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_dropped", "kept"])

    h1 = F.transform("hashes", lambda x: F.coalesce(x["h1"], F.lit(SHORT_LINE)))
    text = F.coalesce("row.text", F.lit(""))  # taken from the row, so that the join moves it once
    return (carried_docs.drop("text").join(dropped, "doc", "left")
            .select("row", "doc", F.size("hashes").cast("long").alias("n_lines"),
                    without(text, h1, "gone").alias("out"))
            .select("row", "doc", "n_lines", "out.n_dropped", "out.kept"))


def query_deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(F.col("doc").alias("doc_id"), "n_lines", "n_dropped",
                                    F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
