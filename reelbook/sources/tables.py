"""Readers for the stored tables the jobs start from.

Every reader selects only the columns its job uses, so Parquet scans read just
those column chunks (``ReadSchema`` in the plan) and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SPIN_COLUMNS = ("line_no", "id", "event_time", "play_bet", "play_win")
AB_COLUMNS = ("player_id", "group_name", "spins", "mean_wager", "preferred_game", "spend")
LINE_COLUMNS = ("file_name", "line_no", "line")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def spin_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported spin log: one row per spin, ``line_no`` is its file position."""
    return read_table(spark, base_dir, "spin_history", SPIN_COLUMNS)


def ab_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """The experiment frame: one row per player and group assignment."""
    return read_table(spark, base_dir, "ab_players", AB_COLUMNS)


def spin_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed spin event files, one row per text line."""
    return read_table(spark, base_dir, "spin_lines", LINE_COLUMNS)


def login_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed player login files, one row per text line."""
    return read_table(spark, base_dir, "login_lines", LINE_COLUMNS)


def l3_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The level-3 order-book feed in its sparse four-group layout."""
    return read_table(spark, base_dir, "l3_events")
