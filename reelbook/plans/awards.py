"""Free-spin award jobs and spin-log profiles over the exported spin log.

The award is three times a player's best free-spin win. Four legacy definitions
of "best" exist and disagree on edge cases (null bets, negative amounts, runs
with no later paid spin); each is kept as its own job so old reports can be
reproduced, and :func:`award_variant_comparison` lines them up per player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators import asof, runs
from reelbook.session import run_dir
from reelbook.sources import files, tables

CHIPS_PER_DOLLAR = 10_000_000   # chips in one dollar
CHIPS_PER_CENT_DIGITS = 5          # a cent is 10^5 chips
AWARD_MULTIPLIER = 3            # an award pays three times the best free win
CHIPS_TYPE = "decimal(38,5)"


def _chips(best):
    return (best * F.lit(AWARD_MULTIPLIER)).cast(CHIPS_TYPE)


def _awards_exact_dollars(best: DataFrame) -> DataFrame:
    chips = _chips(F.col("best"))
    return best.select(F.col("id").alias("PlayerId"), chips.alias("ChipsAwarded"),
                       (chips.cast("double") / F.lit(float(CHIPS_PER_DOLLAR))).alias("DollarsAwarded"))


def distinct_players(spins: DataFrame) -> DataFrame:
    return spins.select("id").distinct()


def scheduled_awards(spins: DataFrame, slice_seconds: int = runs.DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Best free run in time order, tripled; players without a run get zero."""
    best = runs.best_free_run(spins, slice_seconds)
    everyone = distinct_players(spins).join(best, "id", "left")
    filled = everyone.select("id", F.coalesce(F.col("best"), F.lit(0)).cast(CHIPS_TYPE).alias("best"))
    return _awards_exact_dollars(filled)


def file_order_awards(spins: DataFrame, block_rows: int = runs.DEFAULT_FILE_BLOCK) -> DataFrame:
    """Runs in file order across players; only players with a free run."""
    return _awards_exact_dollars(runs.best_free_run_file_order(spins, block_rows))


def procedure_awards(spins: DataFrame, slice_seconds: int = runs.DEFAULT_SLICE_SECONDS,
                     order: tuple[str, ...] = runs.SPIN_ORDER) -> DataFrame:
    """Best paid segment, tripled, with dollars rounded half up to cents."""
    best = runs.best_paid_segment(spins, slice_seconds, order)
    chips = _chips(F.col("best"))
    # Rounded once, to whole cents of chips: a division would round before that.
    dollars = (F.round(chips, -CHIPS_PER_CENT_DIGITS) / F.lit(CHIPS_PER_DOLLAR)).cast("decimal(38,2)")
    return best.select(F.col("id").alias("PlayerId"), chips.alias("ChipsAwarded"),
                       dollars.alias("DollarsAwarded"))


def _anchor(spins: DataFrame):
    return ((F.col("play_bet") == 0) & F.col("play_win").isNotNull() & (F.col("play_win") != 0))


def best_closed(spins: DataFrame, slice_seconds: int = asof.DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Largest win from a winning free spin until the next paid spin, per player.

    Players with a winning free spin appear; ``best`` is null when none of their
    windows closes with a later paid spin.
    """
    return (asof.seconds_table(spins, slice_seconds).filter("free_win")
            .groupBy("id").agg(F.max("win_until_paid").cast(CHIPS_TYPE).alias("best")))


def next_paid_spin(spins: DataFrame, slice_seconds: int = asof.DEFAULT_SLICE_SECONDS) -> DataFrame:
    seconds = asof.seconds_table(spins, slice_seconds).select("id", "event_time", "next_paid_time")
    return spins.select("line_no", "id", "event_time").join(seconds, ["id", "event_time"]) \
        .select("line_no", "id", "event_time", "next_paid_time")


def free_run_win_until_paid(spins: DataFrame,
                            slice_seconds: int = asof.DEFAULT_SLICE_SECONDS) -> DataFrame:
    seconds = asof.seconds_table(spins, slice_seconds)
    anchors = spins.filter(_anchor(spins)).select("line_no", "id", "event_time")
    return anchors.join(seconds, ["id", "event_time"]).select(
        "line_no", "id", "event_time", "next_paid_time",
        F.col("win_until_paid").alias("total_win"))


def players_without_award(spins: DataFrame) -> DataFrame:
    """Players none of whose spins is free (bet exactly 0), null bets included."""
    return (spins.groupBy("id")
            .agg(F.max((F.col("play_bet") == 0).cast("int")).alias("__free"))
            .filter(F.col("__free").isNull() | (F.col("__free") == 0))
            .select("id"))


def spin_kind_counts(spins: DataFrame) -> DataFrame:
    bet, win = F.col("play_bet"), F.col("play_win")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return spins.groupBy("id").agg(
        F.count(F.lit(1)).alias("spins"),
        n(bet.isNull()).alias("unknown_bet"),
        n(bet == 0).alias("free"),
        n(bet != 0).alias("paid"),
        n(bet > 0).alias("positive_paid"),
        n((bet == 0) & win.isNotNull() & (win != 0)).alias("winning_free"))


def award_variant_comparison(spins: DataFrame,
                             slice_seconds: int = runs.DEFAULT_SLICE_SECONDS,
                             block_rows: int = runs.DEFAULT_FILE_BLOCK) -> DataFrame:
    """The four definitions of a player's best free win, side by side."""
    procedure = runs.best_paid_segment(spins, slice_seconds).withColumnRenamed("best", "best_procedure")
    closed = best_closed(spins, slice_seconds).withColumnRenamed("best", "best_closed")
    scheduled = (scheduled_awards(spins, slice_seconds)
                 .select(F.col("PlayerId").alias("id"),
                         (F.col("ChipsAwarded") / F.lit(AWARD_MULTIPLIER)).cast(CHIPS_TYPE)
                         .alias("best_scheduled")))
    file_order = (runs.best_free_run_file_order(spins, block_rows)
                  .withColumnRenamed("best", "best_file_order"))
    out = distinct_players(spins)
    for part in (procedure, closed, scheduled, file_order):
        out = out.join(part, "id", "left")
    names = ["best_procedure", "best_closed", "best_scheduled", "best_file_order"]
    all_known = F.lit(True)
    for c in names:
        all_known = all_known & F.col(c).isNotNull()
    same = ((F.col("best_procedure") == F.col("best_closed"))
            & (F.col("best_closed") == F.col("best_scheduled"))
            & (F.col("best_scheduled") == F.col("best_file_order")))
    agree = F.when(all_known, same).otherwise(F.lit(False))
    return out.select("id", *[F.col(c).cast(CHIPS_TYPE).alias(c) for c in names],
                      agree.alias("agree"))


def spin_log_shape(spins: DataFrame) -> DataFrame:
    """Rows, columns and distinct players of the spin frame (file position excluded)."""
    frame_columns = [c for c in spins.columns if c != "line_no"]
    return spins.agg(F.count(F.lit(1)).alias("rows"),
                     F.lit(len(frame_columns)).cast("long").alias("columns"),
                     F.count_distinct("id").alias("players"))


def approx_daily_active_players(spins: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct spinning players per calendar day."""
    return (spins.groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("players")))


def write_awards_csv(awards: DataFrame, path: str) -> None:
    """One CSV with a header, sorted by player, replacing the previous file.

    A single file is written by one task. That task also sorts, spilling as needed: parts
    sorted elsewhere could reach it in any order.
    """
    (awards.repartition(1).sortWithinPartitions("PlayerId")
     .write.mode("overwrite").option("header", True).csv(path))


def read_awards_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "PlayerId BIGINT, ChipsAwarded DECIMAL(38,5), DollarsAwarded DOUBLE"
    ).option("header", True).csv(path)


def pay_spin_file(spark: SparkSession, spin_csv: str, awards_path: str) -> DataFrame:
    """The scheduled job from file to file: read the exported spins, write and return the awards.

    Spins of a player at the same time keep their order in the file.
    """
    write_awards_csv(scheduled_awards(files.read_spin_csv(spark, spin_csv)), awards_path)
    return read_awards_csv(spark, awards_path)


# Query entry points: (spark, tables folder) -> DataFrame.

def query_sessionize_spins(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.sessionize(tables.spin_history(spark, base_dir))


def query_free_spin_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    sessions = runs.free_sessions(runs.sessionize(tables.spin_history(spark, base_dir)))
    return sessions.select("id", "run_no", "start_time", "end_time", "spins", "total_win")


def award_cost_by_day(spins: DataFrame) -> DataFrame:
    """Per event date, what the scheduled awards would pay for the free runs ending that day.

    Each player is paid for the best of those runs; dates on which none ends cost nothing.
    """
    sessions = runs.free_sessions(runs.sessionize(spins))
    best = (sessions.groupBy("id", F.to_date("end_time").alias("event_date"))
            .agg(F.max(F.coalesce("total_win", F.lit(0))).alias("best")))
    paid = best.groupBy("event_date").agg(F.sum("best").alias("best"))
    days = spins.select(F.to_date("event_time").alias("event_date")).filter("event_date IS NOT NULL").distinct()
    chips = _chips(F.coalesce("best", F.lit(0)))
    return days.join(paid, "event_date", "left").select(
        "event_date", chips.alias("ChipsAwarded"),
        (chips.cast("double") / F.lit(float(CHIPS_PER_DOLLAR))).alias("DollarsAwarded"))


def query_award_cost_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return award_cost_by_day(tables.spin_history(spark, base_dir))


def query_free_spin_awards_scheduled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily run: pay the awards, write the CSV, hand back what was written."""
    out = run_dir(spark, "scheduled-awards")
    write_awards_csv(scheduled_awards(tables.spin_history(spark, base_dir)), out)
    return read_awards_csv(spark, out)


def query_free_spin_awards_procedure(spark: SparkSession, base_dir: str) -> DataFrame:
    return procedure_awards(tables.spin_history(spark, base_dir))


def query_free_spin_awards_file_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_order_awards(tables.spin_history(spark, base_dir))


def query_free_spin_best_closed(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_closed(tables.spin_history(spark, base_dir))


def query_next_paid_spin(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_paid_spin(tables.spin_history(spark, base_dir))


def query_free_run_win_until_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    return free_run_win_until_paid(tables.spin_history(spark, base_dir))


def query_players_without_award(spark: SparkSession, base_dir: str) -> DataFrame:
    return players_without_award(tables.spin_history(spark, base_dir))


def query_spin_kind_counts_per_player(spark: SparkSession, base_dir: str) -> DataFrame:
    return spin_kind_counts(tables.spin_history(spark, base_dir))


def query_award_variant_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return award_variant_comparison(tables.spin_history(spark, base_dir))


def query_spin_log_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return spin_log_shape(tables.spin_history(spark, base_dir))


def query_approx_daily_active_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_active_players(tables.spin_history(spark, base_dir))
