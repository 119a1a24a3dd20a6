"""Cohort retention and revenue per install from player login records.

A cohort is an install day ``d``; a unit is a distinct ``(player, d)`` pair.
Day-``n`` activity asks whether the player logged in on day ``d + n``; day-``m``
spend sums the revenue of all the player's logins between ``d`` and ``d + m``.

The logins are read and parsed once, into ``login_days`` (one row per player,
install day and login day). Two small tables come from it and are joined on
equal keys: ``units`` (one row per player and install day) and ``daily`` (one row
per player and login day, with its rows and revenue). Window conditions become a
fixed fan-out of each unit over the ``m + 1`` days it looks at, so no join
compares ranges and no player's history meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions.numbers import percent_half_up
from reelbook.plans import loads
from reelbook.session import materialize, run_dir
from reelbook.sources import landed, tables

MONEY = "decimal(38,6)"

DayShift = Callable[[Column, Column], Column]


def calendar_shift(day: Column, k: Column) -> Column:
    """Calendar arithmetic: the day ``k`` days after ``day``."""
    return F.date_add(day, k)


def numeric_shift(day: Column, k: Column) -> Column:
    """Legacy arithmetic on the number ``YYYYMMDD``: 20191230 + 3 is 20191233."""
    return day + k


def calendar_key(day: Column) -> Column:
    return day


def numeric_key(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("int")


def logins_from_lines(lines: DataFrame) -> DataFrame:
    """Valid login records of landed lines, as the players load stores them."""
    return landed.valid_rows(landed.parse_login_lines(lines), landed.PLAYER_COLUMNS)


def _days(logins: DataFrame) -> DataFrame:
    return logins.select("id", F.to_date("install_date").alias("install_day"),
                         F.to_date("login_date").alias("login_day"), "revenue")


def login_days(logins: DataFrame) -> DataFrame:
    """One row per (player, install day, login day): login rows and revenue (nulls as 0).

    Stored, since every cohort job reads it more than once.
    """
    return materialize(
        _days(logins).groupBy("id", "install_day", "login_day")
        .agg(F.count(F.lit(1)).alias("day_rows"),
             F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("day_revenue")), "login-days")


def units(days: DataFrame) -> DataFrame:
    """One row per (player, install day) of ``login_days`` with the login rows carrying it."""
    return days.groupBy("id", "install_day").agg(F.sum("day_rows").alias("logins"))


def daily(days: DataFrame, key: Callable[[Column], Column] = calendar_key) -> DataFrame:
    """One row per (player, login day key) of ``login_days``: login rows and revenue."""
    return (days.groupBy("id", key(F.col("login_day")).alias("day_key"))
            .agg(F.sum("day_rows").alias("day_rows"),
                 F.sum("day_revenue").cast(MONEY).alias("day_revenue")))


def player_facts(logins: DataFrame, n: int = 3, m: int = 7,
                 key: Callable[[Column], Column] = calendar_key,
                 shift: DayShift = calendar_shift) -> DataFrame:
    """Per unit: rows on day ``d + n`` and spend over days ``d .. d + m``.

    Columns ``id, install_day, logins, rows_dn, spend_dm``.
    """
    days = login_days(logins)
    u = units(days).withColumn("__d", key(F.col("install_day")))
    per_day = daily(days, key)
    reach = u.select("id", "install_day", "__d",
                     F.explode(F.sequence(F.lit(0), F.lit(max(n, m)))).alias("__k"))
    reach = reach.select("id", "install_day", "__k",
                         shift(F.col("__d"), F.col("__k")).alias("day_key"))
    hits = reach.join(per_day, ["id", "day_key"])
    agg = hits.groupBy("id", "install_day").agg(
        F.sum(F.when(F.col("__k") == n, F.col("day_rows"))).alias("rows_dn"),
        F.sum(F.when(F.col("__k") <= m, F.col("day_revenue"))).alias("spend_dm"))
    out = u.join(agg, ["id", "install_day"], "left")
    return out.select("id", "install_day", "logins",
                      F.coalesce("rows_dn", F.lit(0)).cast("long").alias("rows_dn"),
                      F.coalesce("spend_dm", F.lit(0)).cast(MONEY).alias("spend_dm"))


def retention_arpi(facts: DataFrame) -> DataFrame:
    """Per install day, each unit weighing one: retention and average spend."""
    return (facts.groupBy(F.col("install_day").alias("install_date"))
            .agg(F.count(F.lit(1)).alias("__units"),
                 F.sum((F.col("rows_dn") > 0).cast("long")).alias("__active"),
                 F.sum("spend_dm").alias("__spend"))
            .select("install_date",
                    percent_half_up(F.col("__active"), F.col("__units")).alias("retention_D3"),
                    (F.col("__spend").cast("double") / F.col("__units")).alias("ARPI_D7"))
            .orderBy("install_date"))


def retention_arpi_rows(facts: DataFrame) -> DataFrame:
    """Per install day, each joined login row weighing one.

    A unit with ``k`` login rows and ``c`` rows on day ``d + n`` stands for
    ``k * max(c, 1)`` joined rows, ``k * c`` of them flagged, each carrying the
    unit's spend.
    """
    joined = F.col("logins") * F.greatest(F.col("rows_dn"), F.lit(1))
    return (facts.groupBy(F.col("install_day").alias("install_date"))
            .agg(F.sum(joined).alias("__rows"),
                 F.sum(F.col("logins") * F.col("rows_dn")).alias("__flags"),
                 F.sum(F.col("spend_dm") * joined.cast("decimal(20,0)")).alias("__spend"))
            .select("install_date",
                    percent_half_up(F.col("__flags"), F.col("__rows")).alias("retention_D3"),
                    (F.col("__spend").cast("double") / F.col("__rows")).alias("ARPI_D7"))
            .orderBy("install_date"))


def cohort_retention_arpi(logins: DataFrame, n: int = 3, m: int = 7) -> DataFrame:
    return retention_arpi(player_facts(logins, n, m))


def cohort_retention_arpi_rows(logins: DataFrame, n: int = 3, m: int = 7) -> DataFrame:
    return retention_arpi_rows(player_facts(logins, n, m))


def cohort_retention_arpi_numeric_dates(logins: DataFrame, n: int = 3, m: int = 7) -> DataFrame:
    return retention_arpi_rows(player_facts(logins, n, m, numeric_key, numeric_shift))


def cohort_facts(logins: DataFrame, n: int = 3, m: int = 7) -> DataFrame:
    facts = player_facts(logins, n, m)
    return facts.select("id", F.col("install_day").alias("install_date"),
                        (F.col("rows_dn") > 0).cast("int").alias("active_dn"),
                        F.col("spend_dm"), F.col("logins"))


def retention_curve(logins: DataFrame, days: int = 30) -> DataFrame:
    """Share of each cohort logging in on exactly day 1..``days`` after install."""
    stored = login_days(logins)
    u = units(stored)
    present = stored.select("id", F.col("login_day").alias("day_key")).distinct()
    reach = u.select("id", "install_day",
                     F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day_n"))
    reach = reach.withColumn("day_key", F.date_add("install_day", F.col("day_n")))
    active = (reach.join(present, ["id", "day_key"])
              .groupBy("install_day", "day_n").agg(F.count(F.lit(1)).alias("active_players")))
    sizes = u.groupBy("install_day").agg(F.count(F.lit(1)).alias("cohort_players"))
    grid = sizes.select("install_day", "cohort_players",
                        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day_n"))
    out = grid.join(active, ["install_day", "day_n"], "left")
    act = F.coalesce("active_players", F.lit(0)).cast("long")
    return out.select(F.col("install_day").alias("install_date"), F.col("day_n").cast("int"),
                      F.col("cohort_players").cast("long"), act.alias("active_players"),
                      percent_half_up(act, F.col("cohort_players")).alias("retention"))


def arpi_curve(logins: DataFrame, days: int = 30) -> DataFrame:
    """Cumulative revenue per install on day 0..``days`` of each cohort."""
    stored = login_days(logins)
    u = units(stored)
    per_day = daily(stored)
    reach = u.select("id", "install_day",
                     F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_n"))
    reach = reach.withColumn("day_key", F.date_add("install_day", F.col("day_n")))
    spent = (reach.join(per_day, ["id", "day_key"])
             .groupBy("install_day", "day_n").agg(F.sum("day_revenue").alias("__rev")))
    sizes = u.groupBy("install_day").agg(F.count(F.lit(1)).alias("cohort_players"))
    grid = sizes.select("install_day", "cohort_players",
                        F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_n"))
    out = grid.join(spent, ["install_day", "day_n"], "left")
    # One cohort has days + 1 rows here, so this window is tiny.
    w = Window.partitionBy("install_day").orderBy("day_n").rowsBetween(
        Window.unboundedPreceding, 0)
    out = out.withColumn("revenue", F.sum(F.coalesce("__rev", F.lit(0))).over(w).cast(MONEY))
    return out.select(F.col("install_day").alias("install_date"), F.col("day_n").cast("int"),
                      F.col("cohort_players").cast("long"), "revenue",
                      (F.col("revenue").cast("double") / F.col("cohort_players")).alias("arpi"))


def approx_installs(logins: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct installing players per install day."""
    return (_days(logins).groupBy(F.col("install_day").alias("install_date"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("players")))


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return logins_from_lines(landed.spread_lines(tables.login_lines(spark, base_dir)))


def query_cohort_retention_arpi(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention_arpi(_logins(spark, base_dir))


def revenue_by_file_date(logins: DataFrame) -> DataFrame:
    """Per install day, the revenue that landed in each file date."""
    return (logins.groupBy(F.to_date("install_date").alias("install_date"), "datafile_date")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,6)").alias("revenue")))


def query_cohort_revenue_by_file_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_file_date(_logins(spark, base_dir))


def query_cohort_retention_arpi_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention_arpi_rows(_logins(spark, base_dir))


def query_cohort_retention_arpi_numeric_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention_arpi_numeric_dates(_logins(spark, base_dir))


def query_player_cohort_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_facts(_logins(spark, base_dir))


def query_cohort_retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_curve(_logins(spark, base_dir))


def query_cohort_arpi_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return arpi_curve(_logins(spark, base_dir))


def query_approx_cohort_installs(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_installs(_logins(spark, base_dir))


def query_daily_load_then_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the login files (all but the last date first, then the last as the
    daily run), then recompute cohorts over the whole stored players table."""
    target = run_dir(spark, "load-then-cohorts")
    lines = tables.login_lines(spark, base_dir)
    start, end = loads.file_span(lines)
    table, quarantine = f"{target}/players", f"{target}/players_quarantine"
    loads.load_table(spark, loads.PLAYERS, lines, table, quarantine, start, end)
    loads.load_table(spark, loads.PLAYERS, lines, table, quarantine, end, end)
    stored = loads.read_stored(spark, loads.PLAYERS, table)
    return cohort_retention_arpi(stored)


def weekly_flow(logins: DataFrame) -> DataFrame:
    """Per week, from Monday: players active, new, retained, returned and lapsed.

    New players have no login in an earlier week, retained ones were active the week before,
    returned ones are neither. Lapsed players were active the week before, but not in this
    one. Weeks without logins are there too.
    """
    week = F.to_date(F.date_trunc("week", "login_date")).alias("week_start")
    active = logins.filter("id IS NOT NULL AND login_date IS NOT NULL").select("id", week).distinct()
    before = F.lag("week_start").over(Window.partitionBy("id").orderBy("week_start"))
    counts = active.withColumn("before", before).groupBy("week_start").agg(
        F.count("*").alias("active"), F.count_if(F.col("before").isNull()).alias("new"),
        F.count_if(F.col("before") == F.date_sub("week_start", 7)).alias("retained"))
    # One row per week from here on.
    weeks = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).filter("first IS NOT NULL") \
        .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    week_before = counts.select(F.date_add("week_start", 7).alias("week_start"), F.col("active").alias("earlier"))
    filled = weeks.join(counts, "week_start", "left").join(week_before, "week_start", "left").fillna(0)
    return filled.select(
        "week_start", F.col("active").alias("active_players"), F.col("new").alias("new_players"),
        F.col("retained").alias("retained_players"),
        (F.col("active") - F.col("new") - F.col("retained")).alias("returned_players"),
        (F.col("earlier") - F.col("retained")).alias("lapsed_players"))


def query_weekly_player_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_flow(logins_from_lines(tables.login_lines(spark, base_dir)))
