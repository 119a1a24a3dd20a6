"""Hard negatives against all products, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from reelbook.llm import hard_negatives


def plain_negatives(rows):
    """rows: id -> (label, scaled vector)."""
    out = []
    for a in rows:
        if a % 10:
            continue
        label, vector = rows[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in rows.items() if i != a)
        for p, i in [(-s, i) for s, i in ranked if rows[i][0] == label][:5]:
            found = [(-s, j) for s, j in ranked if rows[j][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, i, rank, j, p, s) for rank, (s, j) in enumerate(found, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(8)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(400, 5)).round(1)]
    vectors[50:90] = [vectors[50]] * 40  # ties
    vectors[120], vectors[130] = [0.0] * 5, [1.0, 2.0]
    rows = [(i, v, int(i * 7 % 4), "clash") for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 5, 1), (401, None, 1), (402, [1.0, None], 1), (410, [float("inf")] * 5, 1),
           (420, [1.0] * 5, None), (430, [1e300] * 5, 1), (440, [3e13] * 5, 1)]
    frame = spark.createDataFrame(rows + [(*r, None) for r in odd] + rows[:3],
                                  "vec_id long, embedding array<double>, label int, anchor string")
    got = hard_negatives.hard_negatives(frame.filter("vec_id < 430"), F.col("id") % 10 == 0)
    scaled = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label, _ in rows}
    want = plain_negatives(scaled)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500
    assert hard_negatives.hard_negatives(frame, F.col("id") % 10 == 0).count() > 0  # huge components
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("id") % 10 == 0).count() == 0
