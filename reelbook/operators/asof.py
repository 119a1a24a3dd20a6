"""Forward as-of and interval joins of a player's spins to the same spins.

Both work on the history collapsed to one row per ``(id, event_time)``, since
rows in the same second are never "later" than each other. A player's history is
cut into time slices:

* within a slice, the next paid second and the wins before it come from windows;
* one summary row per slice, with its total win and first paid second, tells the
  slices before it where the next paid spin is and what was won until then.

No pairs of spins are ever formed, so a player with millions of spins costs
linear work, and the spins are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.times import time_bucket

DEFAULT_SLICE_SECONDS = 60


def seconds_table(spins: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Per ``(id, event_time)``: next paid time and the win from it until then.

    Columns: ``id, event_time, free_win, next_paid_time, win_until_paid``. A paid spin has
    ``play_bet > 0``. ``win_until_paid`` sums the non-null wins of all the
    player's rows at or after ``event_time`` and before ``next_paid_time``; it is
    null when there is no later paid spin. ``free_win`` tells whether a free spin won at
    that time. Spins without player or time are left out.
    """
    bet, win = F.col("play_bet"), F.col("play_win")
    sliced = (spins.filter("id IS NOT NULL AND event_time IS NOT NULL")
              .select("id", "event_time", "play_bet", "play_win",
                      time_bucket(F.col("event_time"), slice_seconds).alias("slice"))
              .repartition("id", "slice"))
    seconds = sliced.groupBy("id", "slice", "event_time").agg(
        F.coalesce(F.sum(win), F.lit(0)).alias("win"),
        F.coalesce(F.max(bet > 0), F.lit(False)).alias("paid"),
        F.coalesce(F.max((bet == 0) & (win != 0)), F.lit(False)).alias("free_win"))

    here = Window.partitionBy("id", "slice")
    earlier = (Window.unboundedPreceding, -1)
    before = F.sum("win").over(here.orderBy("event_time").rowsBetween(*earlier))
    scanned = seconds.withColumn("before", F.coalesce(before, F.lit(0)))
    paid = F.when(F.col("paid"), F.struct(F.col("event_time").alias("time"), "before"))
    # Scanned from the end: a frame that ends at the last row would be quadratic.
    following = F.last(paid, ignorenulls=True).over(here.orderBy(F.desc("event_time")).rowsBetween(*earlier))

    player = Window.partitionBy("id")
    offset = F.sum("total").over(player.orderBy("slice").rowsBetween(*earlier))
    slices = (scanned.groupBy("id", "slice").agg(F.sum("win").alias("total"), F.min(paid).alias("first"))
              .withColumn("offset", F.coalesce(offset, F.lit(0))))
    first = F.when(F.col("first").isNotNull(), F.struct(
        "first.time", (F.col("first.before") + F.col("offset")).alias("before")))
    later = F.last(first, ignorenulls=True).over(player.orderBy(F.desc("slice")).rowsBetween(*earlier))
    slices = slices.withColumn("later", later).select(
        "id", "slice", F.struct("later.time", (F.col("later.before") - F.col("offset")).alias("before")).alias("later"))

    joined = scanned.withColumn("next", following).join(slices, ["id", "slice"], "left")
    return joined.select(
        "id", "event_time", "free_win", F.coalesce("next.time", "later.time").alias("next_paid_time"),
        (F.coalesce("next.before", "later.before") - F.col("before")).cast("decimal(38,5)").alias("win_until_paid"))
