"""Hard negatives for training an embedding model.

A hard negative of an anchor and one of its positives has another label, yet scores close to
the positive. Anchors meet all rows in blocks. Each block hands on only the rows that can
still count: the best of the anchor's own label, then for each positive the best rows of
other labels within its band of scores. Their scores are packed into keys (anchor, falling
score, id), partitioned by anchor and sorted within partitions. One pass over the sorted rows
opens a window at each positive and fills it with the negatives that follow, so an anchor's
rows are never held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.session import materialize

SCALE = 256
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
ANCHORS_AT_ONCE = 64  # rows of the score matrix that are in memory together
POSITIVES, NEGATIVES = 5, 10
BAND = (30, 90)  # a negative's score, in percent of the positive's
_EXACT, _LARGEST = 2.0 ** 53, 1 << 56
_POSITIVE, _NEGATIVE = 0, 1


def _scaled(embeddings: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with components floor(256 * x), of rows that can take part."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                vectors = [np.floor(SCALE * np.asarray(v, dtype=np.float64)) for v in batch["vector"]]
            whole = [bool(np.isfinite(v).all()) for v in vectors]
            yield batch.assign(vector=[v.tobytes() for v in vectors])[whole]

    clean = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                              F.col(vector_col).cast("array<double>").alias("vector")).dropna()
    one = F.min(F.struct("label", "vector")).alias("one")
    return clean.mapInPandas(run, "id long, label long, vector binary").groupBy("id").agg(one).select("id", "one.*")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = [np.frombuffer(v) for v in vectors]
    return np.stack([np.pad(v, (0, width - len(v))) for v in rows])


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact whole inner products, at most 2**56 in size."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < _EXACT:
        return (left @ right.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in side], dtype=object) for side in (left, right)]
    return np.clip(whole[0] @ whole[1].T, -_LARGEST, _LARGEST).astype(np.int64)


def _met(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], pick: Callable) -> DataFrame:
    """(anchor, id, score) of the rows that ``pick(anchor, scores, rows)`` chooses, block by block.

    Every block of anchors meets every block of rows in a task of its own. ``pick`` gets one
    anchor, its scores with the block's rows in order of id, and returns row numbers.
    """
    ours, theirs = blocks

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # New names, so that a frame can meet itself.
        return frame.toDF(*frame.columns).select("*", F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
                            F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other)
                            ).repartition(ours * theirs, "a", "r")

    def meet(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor": [], "id": [], "score": []}, dtype=np.int64)]
        if len(some) and len(block):
            block = block.sort_values("id", ignore_index=True)
            width = max(some["vector"].map(len).max(), block["vector"].map(len).max()) // 8
            right, ids = _matrix(block["vector"], width), block["id"].to_numpy()
            for at in range(0, len(some), ANCHORS_AT_ONCE):
                part = some.iloc[at:at + ANCHORS_AT_ONCE]
                for anchor, scores in zip(part.itertuples(), _products(_matrix(part["vector"], width), right),
                                          strict=True):
                    chosen = pick(anchor, scores, block)
                    found.append(pd.DataFrame({"anchor": anchor.id, "id": ids[chosen], "score": scores[chosen]}))
        return pd.concat(found)

    return (dealt(anchors, "a", ours, "r", theirs).groupBy("a", "r")
            .cogroup(dealt(rows, "r", theirs, "a", ours).groupBy("a", "r"))
            .applyInPandas(meet, "anchor long, id long, score long"))


def _in_windows(keys: Iterator[pd.DataFrame], negatives: int, band: tuple[int, int]) -> Iterator[pd.DataFrame]:
    """The negatives of each positive, from rows that arrive by anchor and falling score."""
    anchor, windows = None, []
    for batch in keys:
        found = []
        for a, falling, kind, i in zip(batch["anchor"], batch["falling"], batch["kind"], batch["id"], strict=True):
            if a != anchor:
                anchor, windows = a, []
            if kind == _POSITIVE:
                windows.append([i, -falling, 0])
                continue
            for window in windows:
                positive, score, count = window
                if count < negatives and band[0] * score <= -100 * falling <= band[1] * score:
                    window[2] += 1
                    found.append((a, positive, count + 1, i, score, -falling))
        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                           "negative_score"])


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, band: tuple[int, int] = BAND, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``is_anchor`` is a condition on ``id``. A score is the inner product of vectors with
    components floor(256 * x). An anchor's positives are the ``positives`` best other rows of
    its label. For each, the result has the ``negatives`` best rows of other labels whose score
    is within ``band`` percent of the positive's; ties go to the smaller id. Rows without id,
    label or vector, or with a null or infinite component, take no part. Rows that share an id
    count as one, with the smallest label and vector. Shorter vectors count as padded with
    zeros, and scores beyond 2**56 as that.
    """
    rows = materialize(_scaled(embeddings, id_col, vector_col, label_col), "vectors")
    anchors = rows.filter(is_anchor)
    blocks = (max(1, -(-anchors.count() // BLOCK_ANCHORS)), max(1, -(-rows.count() // BLOCK_ROWS)))

    def own_label(anchor, scores: np.ndarray, block: pd.DataFrame) -> np.ndarray:
        own = np.flatnonzero((block["label"].to_numpy() == anchor.label) & (block["id"].to_numpy() != anchor.id))
        return own[np.argsort(-scores[own], kind="stable")[:positives]]

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = materialize(_met(anchors, rows, blocks, own_label).withColumn("place", F.row_number().over(best))
                         .filter(F.col("place") <= positives).drop("place"), "positives")

    def near_positives(anchor, scores: np.ndarray, block: pd.DataFrame) -> np.ndarray:
        other = np.flatnonzero(block["label"].to_numpy() != anchor.label)
        other = other[np.argsort(-scores[other], kind="stable")]
        falling = -100 * scores[other]
        windows = [other[:0]]
        for score in anchor.positives:
            first, end = np.searchsorted(falling, [-band[1] * score, 1 - band[0] * score])
            windows.append(other[first:min(end, first + negatives)])
        return np.unique(np.concatenate(windows))

    targets = anchors.join(chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("positives")),
                           "id")
    found = _met(targets, rows, blocks, near_positives)
    keys = (chosen.withColumn("kind", F.lit(_POSITIVE)).union(found.withColumn("kind", F.lit(_NEGATIVE)))
            .select("anchor", (-F.col("score")).alias("falling"), "kind", "id"))
    return (keys.repartition("anchor").sortWithinPartitions("anchor", "falling", "kind", "id")
            .mapInPandas(lambda batches: _in_windows(batches, negatives, band),
                         "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                         "negative_score long"))
