"""Exact search for the largest inner products with an M-tree.

With one more component that brings every vector to the same length, the largest inner
product is the smallest Euclidean distance. A tree's pages hold vectors around a pivot,
with the covering radius and the distance to the parent's pivot. Search opens the page with
the smallest possible distance first. The stored distances and the triangle inequality rule
out pages, many without computing a distance, once no closer vector can be inside.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.llm.corpus import table
from reelbook.session import materialize

PAGE = 128
FAN_OUT = 8
SHARD_ROWS = 16_384
BLOCK_QUERIES = 512  # a tree is sent once to each block
SCALE = 256
_EXACT = 2.0 ** 53


@dataclass
class Node:
    pivot: np.ndarray
    radius: float
    to_parent: float
    children: list[Node] = field(default_factory=list)
    rows: np.ndarray | None = None  # of a leaf page


class MetricTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        squares = (vectors ** 2).sum(axis=1)
        self.length = float(squares.max())
        self.largest = float(np.abs(vectors).max())
        self.points = np.column_stack([vectors, np.sqrt(self.length - squares)])
        self.root = self._node(np.arange(len(ids)), None)

    def _node(self, rows: np.ndarray, parent: np.ndarray | None) -> Node:
        pivot = self.points[rows].mean(axis=0)
        far = np.linalg.norm(self.points[rows] - pivot, axis=1)
        node = Node(pivot, float(far.max()),
                    0.0 if parent is None else float(np.linalg.norm(pivot - parent)))
        if len(rows) <= PAGE:
            node.rows = rows
            return node
        parts = [rows]
        while len(parts) < FAN_OUT and max(map(len, parts)) > PAGE:
            largest = parts.pop(int(np.argmax([len(p) for p in parts])))
            points = self.points[largest]
            one = points[np.linalg.norm(points - points[0], axis=1).argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            order = np.argsort(points @ (one - other), kind="stable")
            parts += [largest[order[:len(order) // 2]], largest[order[len(order) // 2:]]]
        node.children = [self._node(p, pivot) for p in parts]
        return node

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self.points[rows, :-1]
        if self.largest * np.abs(query).max() * len(query) < _EXACT:
            return (vectors @ query).astype(np.int64)
        q = [int(x) for x in query]
        return np.array([sum(int(a) * b for a, b in zip(v, q, strict=True)) for v in vectors])

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) except ``own``; equal scores go to the smaller id."""
        width = self.points.shape[1] - 1
        query = np.pad(query, (0, max(0, width - len(query))))[:width]
        target = np.append(query, 0.0)
        reach = float(query @ query) + self.length  # squared distance = reach - 2 * score
        best: list[tuple[int, int]] = []  # heap with the worst first, as (score, -id)
        limit = np.inf
        start = float(np.linalg.norm(self.root.pivot - target))
        waiting = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        count = 0
        while waiting:
            least, _, distance, node = heapq.heappop(waiting)
            if least > limit:
                break
            if node.rows is not None:
                scores = self._scores(node.rows, query)
                good = scores >= best[0][0] if len(best) == k else slice(None)
                for score, i in zip(scores[good].tolist(), self.ids[node.rows[good]].tolist(), strict=True):
                    found = (score, -i)
                    if i != own and (len(best) < k or found > best[0]):
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, found)
                if len(best) == k:  # a little wider, for rounding
                    limit = np.sqrt(max(0.0, reach - 2 * best[0][0]) * (1 + 1e-9)) + 1e-6 * np.sqrt(reach)
                continue
            for child in node.children:
                if abs(distance - child.to_parent) - child.radius > limit:
                    continue
                away = float(np.linalg.norm(child.pivot - target))
                if away - child.radius <= limit:
                    count += 1
                    heapq.heappush(waiting, (max(0.0, away - child.radius), count, away, child))
        return [(score, -i) for score, i in sorted(best, reverse=True)]


def _packed(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with components floor(256 * x) as doubles, for vectors of finite numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scaled = [np.floor(SCALE * np.asarray(v, dtype=np.float64)) for v in batch["vector"]]
            whole = [bool(len(v) and np.isfinite(v).all()) for v in scaled]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [v.tobytes() for v in scaled]})[whole]

    return vectors.mapInPandas(run, "vec_id long, vector binary")


def top_products(embeddings: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The k largest inner products of each query: query_id, rank, vec_id, score.

    ``queries`` has the ids of rows of ``embeddings`` to search for. Rows without an id or
    with a null, missing or infinite component take no part; rows that share an id count as
    one, with the smallest vector. Shorter vectors count as padded with zeros. Each block of
    queries searches each shard's tree, and the shards' best are merged.
    """
    clean = (embeddings.select(F.col(id_col).cast("long").alias("vec_id"),
                               F.col(vector_col).cast("array<double>").alias("vector"))
             .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()))
    packed = materialize(_packed(clean).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    shards = max(1, -(-packed.count() // SHARD_ROWS))

    def matrix(column: pd.Series) -> np.ndarray:
        rows = [np.frombuffer(v) for v in column]
        return np.stack([np.pad(v, (0, max(map(len, rows)) - len(v))) for v in rows])

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        tree = MetricTree(shard["vec_id"].to_numpy(), matrix(shard["vector"]))
        return pd.DataFrame({"tree": [pickle.dumps(tree)]})

    trees = materialize(packed.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
                        .applyInPandas(build, "tree binary"), "trees")
    asked = packed.join(queries.select(F.col(id_col).cast("long").alias("vec_id")).distinct(), "vec_id")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    blocked = (asked.groupBy(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, asked_here in zip(batch["tree"], batch["queries"], strict=True):
                tree = pickle.loads(data)
                yield pd.DataFrame(
                    [(q["vec_id"], i, score) for q in asked_here
                     for score, i in tree.search(q["vec_id"], np.frombuffer(q["vector"]), k)],
                    columns=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (trees.select("tree", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .withColumn("block", F.col("block").cast("long")).join(blocked, "block")
            .mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def query_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    embeddings = table(spark, tables_dir, "embeddings")
    return top_products(embeddings, embeddings.filter(F.col("vec_id") % 50 == 0))
