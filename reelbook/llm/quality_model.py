"""A factorisation machine that scores how well written a document is.

Inputs are the words, hashed to buckets and weighted by their share of the text, and
statistics of the text's structure and length, cut into bands. All pairs of inputs
interact through low-rank vectors; the sum-of-squares identity gives the sum over pairs in
time linear in the number of words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.corpus import carried, table

WORD_BUCKETS = 1 << 15
BANDS = 16
STATISTICS = 9
RANK = 8
TRAINING_ROWS = 4_000
KEEP_SCORE = 0.3

# Kinds of bytes: 0 other (also non-ASCII), 1 upper case, 2 lower case, 3 digit, 4 mark, 5 white space.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58] = 1, 2, 3
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4
_KINDS[[9, 10, 11, 12, 13, 32]] = 5


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Input numbers and weights: one per word occurrence, then one per statistic."""
    raw = text.encode()
    words = raw.split()
    n = max(1, len(words))
    kinds = np.bincount(_KINDS[np.frombuffer(raw, dtype=np.uint8)], minlength=6) / max(1, len(raw))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    shares = [kinds[1], kinds[3], kinds[4], kinds[5], len(set(words)) / n,
              1 - len(set(lines)) / max(1, len(lines))]
    sizes = [len(words), len(raw) / n, len(lines)]
    bands = [min(BANDS - 1, int(s * BANDS)) if i > 3 else min(BANDS - 1, int(np.sqrt(s) * BANDS))
             for i, s in enumerate(shares)]
    bands += [min(BANDS - 1, int(np.log2(1 + s))) for s in sizes]
    hashed = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words)) % WORD_BUCKETS
    statistics = WORD_BUCKETS + BANDS * np.arange(STATISTICS) + np.array(bands)
    weights = np.concatenate([np.full(len(words), 1 / n), np.ones(STATISTICS)])
    return np.concatenate([hashed, statistics]), weights.astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray  # per input
    factors: np.ndarray  # per input and rank

    def margins(self, rows: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log-odds per row: bias + Σ w·x + ½ Σ_rank ((Σ v·x)² − Σ (v·x)²)."""
        return np.array([self.bias + float(self.linear[i] @ x) + self._pairs(i, x)
                         for i, x in rows])

    def _pairs(self, inputs: np.ndarray, x: np.ndarray) -> float:
        vx = self.factors[inputs] * x[:, None]
        return 0.5 * float((vx.sum(0) ** 2).sum() - (vx ** 2).sum())

    def scores(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(features(t) for t in texts), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Logistic loss by adaptive gradient steps, a fixed order and fixed first factors."""
    rng = np.random.default_rng(seed)
    size = WORD_BUCKETS + BANDS * STATISTICS
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                                 rng.normal(0, 0.05, (size, RANK)).astype(np.float32))
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, RANK), 1e-3, np.float32)
    merged = []  # one entry per distinct input of a row
    for inputs, x in rows:
        distinct, at = np.unique(inputs, return_inverse=True)
        merged.append((distinct, np.bincount(at, x).astype(np.float32)))
    for _ in range(epochs):
        for r in rng.permutation(len(merged)):
            i, x = merged[r]
            v = model.factors[i]
            vx = v * x[:, None]
            total = vx.sum(0)
            margin = (model.bias + float(model.linear[i] @ x)
                      + 0.5 * float((total ** 2).sum() - (vx ** 2).sum()))
            slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[r]
            gw = slope * x + decay * model.linear[i]
            gv = slope * x[:, None] * (total - vx) + decay * v
            seen_w[i] += gw ** 2
            seen_v[i] += gv ** 2
            model.linear[i] -= rate * gw / np.sqrt(seen_w[i])
            model.factors[i] -= rate * gv / np.sqrt(seen_v[i])
            model.bias -= 0.01 * slope
    return model


def held_out(doc_id: str = "doc_id"):
    """Every fifth document by checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fits on at most ``rows`` labelled documents, those first by hash of their id.

    Only documents that are not held out count, with label 0 or 1. Without any, every
    score is one half.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .filter(~held_out()).groupBy(F.col("doc_id").alias("doc"))
              .agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc"), "doc").limit(rows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"], "quality": batch["quality"],
                                "inputs": [i.astype("<i4").tobytes() for i, _ in found],
                                "weights": [x.astype("<f4").tobytes() for _, x in found]})

    sample = (carried(docs).select("doc", "text").join(F.broadcast(chosen), "doc")
              .mapInPandas(run, "doc long, quality int, inputs binary, weights binary")
              .dropDuplicates(["doc"]).toPandas().sort_values("doc"))
    return fit([(np.frombuffer(i, "<i4"), np.frombuffer(x, "<f4"))
                for i, x in zip(sample["inputs"], sample["weights"], strict=True)],
               sample["quality"].to_numpy(dtype=np.float32))


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``row`` (all columns of the document), doc, text and its score from 0 to 1.

    Null text counts as empty. Each row is scored alone, so repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return carried(docs).withColumn("score", score("text"))


def query_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, table(spark, tables_dir, "labels"))
    return score_documents(docs, model).select(
        F.col("doc").alias("doc_id"), held_out("doc").alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
