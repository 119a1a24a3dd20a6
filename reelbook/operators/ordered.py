"""Ordered scans that stay parallel when one key owns a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one
task. Player and book histories are heavily skewed (one player or book can hold a
third of all rows), so every ordered computation here runs in two levels:

1. rows are split by ``(key, bucket)``, where ``bucket`` is a coarse, monotone
   function of the order (a time slice, a block of sequence numbers). Each slice is
   scanned with an ordinary window, in parallel;
2. one summary row per ``(key, bucket)`` carries what the next slice needs (a
   bucket total, the last row). A window over these small summaries, one row per
   slice, stitches the slices back together, and a join on ``(key, bucket)`` hands
   the offsets to the rows.

The rows are shuffled by ``(key, bucket)``, and once more with only the columns that
the summaries need; there are as many summaries as slices that hold rows. Results
equal the single-window form for any bucket width, which the tests check with widths
that split every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def _order_cols(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _stage_bucket(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str, bool]:
    """Attach the bucket column; a name of an existing column is used as is."""
    if isinstance(bucket, str):
        return df, bucket, False
    return df.withColumn(_BUCKET, bucket), _BUCKET, True


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      bucket: Column | str, aggs: dict[str, tuple[str, Column]],
                      inclusive: bool = True, descending: bool = False) -> DataFrame:
    """Add running ``sum``/``min``/``max`` columns over each key's ordered rows.

    ``aggs`` maps an output column to ``(function, expression)``. With
    ``inclusive`` the current row is part of its own total, otherwise only earlier
    rows are. ``descending`` runs the scan from the end (for "next" lookups; a
    frame ending at ``unboundedFollowing`` would be quadratic). ``order`` must
    identify rows uniquely within a key, and ``bucket`` must not decrease along
    ``order``. A running sum over no rows is 0; a running min or max over no rows
    (or only nulls) is null.
    """
    keys = list(keys)
    staged, b, made = _stage_bucket(df, bucket)
    for name, (_, expr) in aggs.items():
        staged = staged.withColumn(f"__v_{name}", expr)

    local = Window.partitionBy(*keys, b).orderBy(*_order_cols(order, descending))
    local = local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    scanned = staged
    for name, (fn, _) in aggs.items():
        scanned = scanned.withColumn(f"__l_{name}", _AGG[fn](f"__v_{name}").over(local))

    summary = scanned.groupBy(*keys, b).agg(
        *[_AGG[fn](f"__v_{name}").alias(f"__t_{name}") for name, (fn, _) in aggs.items()])
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    earlier = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, b,
        *[_AGG[fn](f"__t_{name}").over(earlier).alias(f"__o_{name}")
          for name, (fn, _) in aggs.items()])

    out = scanned.join(summary, [*keys, b], "left")
    for name, (fn, _) in aggs.items():
        loc, off = F.col(f"__l_{name}"), F.col(f"__o_{name}")
        if fn == "sum":
            value = F.coalesce(loc, F.lit(0)) + F.coalesce(off, F.lit(0))
        elif fn == "min":
            value = F.least(loc, off)
        else:
            value = F.greatest(loc, off)
        out = out.withColumn(name, value)
    helpers = ([b] if made else []) + [f"__{p}_{n}" for n in aggs for p in ("v", "l", "o")]
    return out.drop(*helpers)


def number_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                cols: Sequence[str], breaks: Callable[[Column, Column], Column],
                name: str) -> DataFrame:
    """Number each key's runs from 1, in ``order``, as column ``name``.

    A key's first row starts a run, and so does every row for which ``breaks(previous,
    current)`` is true; both are structs of ``cols``. A slice's summary holds its first and
    last row and the runs that start after its first row, so slices are stitched in one step.
    """
    keys, values = list(keys), F.struct(*cols)
    local = Window.partitionBy(*keys, bucket).orderBy(*order)
    previous = F.lag(values).over(local)
    starts = F.when(previous.isNotNull(), breaks(previous, values).cast("long"))
    scanned = df.withColumn("__start", F.coalesce(starts, F.lit(0)))
    scanned = scanned.withColumn("__inner", F.sum("__start").over(
        local.rowsBetween(Window.unboundedPreceding, 0)))

    row = F.struct(*order, values.alias("values"))
    summary = scanned.groupBy(*keys, bucket).agg(
        F.min(row).alias("__first"), F.max(row).alias("__last"), F.sum("__start").alias("__runs"))
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    before = F.lag("__last.values").over(by_bucket)
    opens = F.when(before.isNull(), 1).otherwise(
        F.coalesce(breaks(before, F.col("__first.values")).cast("long"), F.lit(0)))
    summary = summary.withColumn("__opens", opens)
    earlier = F.sum(F.col("__opens") + F.col("__runs")).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, bucket, (F.coalesce(earlier, F.lit(0)) + F.col("__opens"))
                             .alias("__offset"))
    # A slice without a key or time finds no summary and counts from 1.
    return (scanned.join(summary, [*keys, bucket], "left")
            .withColumn(name, F.col("__inner") + F.coalesce("__offset", F.lit(1)))
            .drop("__start", "__inner", "__offset"))


def neighbor_values(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    bucket: Column | str, cols: Sequence[str], direction: str = "previous",
                    prefix: str | None = None) -> DataFrame:
    """Add the values of ``cols`` on the previous (or next) row of the same key.

    Output columns are ``{prefix}{col}`` plus ``{prefix}exists``, which is false on
    a key's first (or last) row, so a null neighbour value can be told apart from
    no neighbour. ``order`` must be unique within a key and ascending; ``bucket``
    must not decrease along it.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    keys, order, cols = list(keys), list(order), list(cols)
    staged, b, made = _stage_bucket(df, bucket)

    local = Window.partitionBy(*keys, b).orderBy(
        *_order_cols(order, descending=direction == "next"))
    scanned = staged.withColumn("__edge_row", F.row_number().over(local) == 1)
    for c in cols:
        scanned = scanned.withColumn(f"__loc_{c}", F.lag(c).over(local))

    edge = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__c_{c}") for c in cols])
    pick = F.max if direction == "previous" else F.min
    summary = scanned.groupBy(*keys, b).agg(pick(edge).alias("__edge"))
    by_bucket = Window.partitionBy(*keys).orderBy(b)
    step = F.lag if direction == "previous" else F.lead
    summary = summary.select(*keys, b, step("__edge").over(by_bucket).alias("__nb"))

    out = scanned.join(summary, [*keys, b], "left")
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("__edge_row"), F.col("__nb").getField(f"__c_{c}"))
            .otherwise(F.col(f"__loc_{c}")))
    out = out.withColumn(
        f"{prefix}exists",
        F.when(F.col("__edge_row"), F.col("__nb").isNotNull()).otherwise(F.lit(True)))
    return out.drop(*([b] if made else []), "__edge_row", "__nb", *[f"__loc_{c}" for c in cols])
