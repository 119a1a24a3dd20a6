"""Exact interpolated quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here an approximate pass (``percentile_approx``, whose rank
error is at most ``n / accuracy``) brackets each wanted order statistic by two
values; an exact count gives the rank of the lower bracket, and only the rows
between the brackets (about ``6 n / accuracy`` of them) are sorted to read off the
exact order statistics. If a bracket ever misses, that quantile falls back to
the whole column, so the answer is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def exact_quantiles(long: DataFrame, key: str, value: str, qs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles of ``value`` per ``key`` by linear interpolation between order stats.

    For count ``n`` and quantile ``q`` the position is ``h = (n - 1) q`` counted from
    0, and the result is ``x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h])``.
    Null values are ignored. Returns ``key, q, quantile``; keys with no values are
    absent.
    """
    vals = long.select(F.col(key), F.col(value).cast("double").alias("__v")) \
        .filter(F.col("__v").isNotNull())
    margin = 3.0 / accuracy
    lows = [max(0.0, q - margin) for q in qs]
    highs = [min(1.0, q + margin) for q in qs]
    stats = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", lows + highs, accuracy).alias("__approx"))
    k = len(qs)
    targets = stats.select(
        key, "__n",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
            F.slice("__approx", 1, k).alias("lo"),
            F.slice("__approx", k + 1, k).alias("hi"))).alias("__t"))
    targets = targets.select(
        key, "__n", F.col("__t.q").alias("q"),
        F.col("__t.lo").alias("__lo"), F.col("__t.hi").alias("__hi"))
    pos = (F.col("__n") - 1).cast("double") * F.col("q")
    targets = targets.withColumn("__r0", F.floor(pos).cast("long")) \
        .withColumn("__r1", F.least(F.col("__r0") + 1, F.col("__n") - 1)) \
        .withColumn("__frac", pos - F.col("__r0"))

    # One row per key and quantile: a handful of rows, so broadcasting is bounded.
    small = F.broadcast(targets)
    paired = vals.join(small, key)
    checks = paired.groupBy(key, "q").agg(
        F.sum((F.col("__v") < F.col("__lo")).cast("long")).alias("__below"),
        F.sum(((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
              .cast("long")).alias("__inside"))
    targets = targets.join(checks, [key, "q"], "left")
    covered = ((F.coalesce("__below", F.lit(0)) <= F.col("__r0"))
               & (F.coalesce("__below", F.lit(0)) + F.coalesce("__inside", F.lit(0))
                  > F.col("__r1")))
    targets = targets.select(
        key, "q", "__r0", "__r1", "__frac",
        F.when(covered, F.col("__lo")).alias("__lo"),
        F.when(covered, F.col("__hi")).alias("__hi"),
        F.when(covered, F.col("__below")).otherwise(F.lit(0)).alias("__offset"))

    window_rows = vals.join(F.broadcast(targets), key).filter(
        (F.col("__lo").isNull() | (F.col("__v") >= F.col("__lo")))
        & (F.col("__hi").isNull() | (F.col("__v") <= F.col("__hi"))))
    # Equal values are counted before they meet, so a value that fills most of a
    # column is one row here.
    values = window_rows.groupBy(key, "q", "__v").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.first(c).alias(c) for c in ("__r0", "__r1", "__frac", "__offset")])
    upto = F.sum("__rows").over(Window.partitionBy(key, "q").orderBy("__v")) + F.col("__offset")
    ranked = values.withColumn("__upto", upto)

    def holds(rank: str):
        return (F.col(rank) < F.col("__upto")) & (F.col(rank) >= F.col("__upto") - F.col("__rows"))

    out = ranked.groupBy(key, "q").agg(
        F.max(F.when(holds("__r0"), F.col("__v"))).alias("__x0"),
        F.max(F.when(holds("__r1"), F.col("__v"))).alias("__x1"),
        F.first("__frac").alias("__frac"))
    return out.select(key, "q", (F.col("__x0") + F.col("__frac") * (F.col("__x1") - F.col("__x0")))
                      .alias("quantile"))
