"""Gaps-and-islands over spin histories: runs of equal bets and paid segments.

All functions take a spin frame with ``line_no, id, event_time, play_bet,
play_win`` and never put one player's history into a single task: ordering is
done per ``(player, time slice)`` and stitched with small per-slice summaries
(see :mod:`reelbook.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.numbers import block_bucket
from reelbook.functions.times import time_bucket
from reelbook.operators.ordered import number_runs, running_aggregate

SPIN_ORDER = ("event_time", "line_no")
# Width of the time slices a player's history is cut into. A slice is one task's
# share of a player, so it must stay small for the busiest player: at 60 s a player
# spinning 10^5 times a second still gives slices of a few million rows.
DEFAULT_SLICE_SECONDS = 60
DEFAULT_FILE_BLOCK = 1 << 16

WIN_TYPE = "decimal(38,5)"


def _slice(spins: DataFrame, slice_seconds: int) -> DataFrame:
    return spins.withColumn("__slice", time_bucket(F.col("event_time"), slice_seconds))


def _bet_changes(previous: Column, current: Column) -> Column:
    """Whether two neighbouring spins have different bets; an unknown bet differs from all."""
    return F.coalesce(previous.play_bet != current.play_bet, F.lit(True))


def sessionize(spins: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Number each player's runs of equal bets in (event_time, line_no) order.

    A row starts a run when it is the player's first, when its bet is null, when
    the previous bet is null, or when the bets differ. ``run_no`` starts at 1.
    """
    numbered = number_runs(_slice(spins, slice_seconds), ["id"], SPIN_ORDER, "__slice",
                           ["play_bet"], _bet_changes, "run_no")
    return numbered.select(*spins.columns, F.col("run_no").cast("long").alias("run_no"))


def free_sessions(runs: DataFrame) -> DataFrame:
    """One row per run of zero bets: span, number of spins and total win."""
    return (runs.filter(F.col("play_bet") == 0)
            .groupBy("id", "run_no")
            .agg(F.min("event_time").alias("start_time"),
                 F.max("event_time").alias("end_time"),
                 F.count(F.lit(1)).alias("spins"),
                 F.coalesce(F.sum("play_win"), F.lit(0)).cast(WIN_TYPE).alias("total_win")))


def best_free_run(spins: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Largest free-run total per player that has at least one free run."""
    sessions = free_sessions(sessionize(spins, slice_seconds))
    return sessions.groupBy("id").agg(F.max("total_win").alias("best"))


def best_paid_segment(spins: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS,
                      order: tuple[str, ...] = SPIN_ORDER) -> DataFrame:
    """Best segment value per player, as the stored procedure pays.

    Spins with a null bet are left out. Segment ``k`` holds the k-th paid spin
    (bet other than 0) and the free spins after it; segment 0 holds the free spins
    before the first paid spin. A segment's value is the sum of its free wins
    (null wins as 0), so a paid spin with no free spins after it is worth 0.
    ``order`` starts with ``event_time``; the rest breaks ties uniquely.
    """
    known = _slice(spins.filter(F.col("play_bet").isNotNull()), slice_seconds)
    segmented = running_aggregate(
        known, ["id"], order, "__slice",
        {"segment": ("sum", (F.col("play_bet") != 0).cast("long"))})
    free_win = F.when(F.col("play_bet") == 0, F.coalesce(F.col("play_win"), F.lit(0)))
    values = (segmented.groupBy("id", "segment")
              .agg(F.coalesce(F.sum(free_win), F.lit(0)).alias("value")))
    return values.groupBy("id").agg(F.max("value").cast(WIN_TYPE).alias("best"))


def best_free_run_file_order(spins: DataFrame, block_rows: int = DEFAULT_FILE_BLOCK) -> DataFrame:
    """Best free-run total per player when runs follow file order across players.

    Rows are ordered by ``line_no`` alone. A run starts at the first row, where the
    player changes, where either bet is null, or where the bets differ. Players
    interleaved with others get several runs. Only players with a free run appear.
    The global order is cut into blocks of ``block_rows`` line numbers; only one
    summary row per block meets in a single task.
    """
    blocked = spins.withColumn("__block", block_bucket(F.col("line_no"), block_rows))
    numbered = number_runs(
        blocked, [], ["line_no"], "__block", ["id", "play_bet"],
        lambda previous, current: ((previous.id != current.id) | _bet_changes(previous, current)),
        "run")
    totals = (numbered.filter(F.col("play_bet") == 0)
              .groupBy("run", "id")
              .agg(F.coalesce(F.sum("play_win"), F.lit(0)).alias("total")))
    return totals.groupBy("id").agg(F.max("total").cast(WIN_TYPE).alias("best"))
