"""A/B experiment summary over the experiment frame (one row per player).

The frame is profiled (shape, metric statistics), checked for players listed
twice or in both groups, and compared per group and per (group, preferred game)
by totals and unweighted means. Rows with a null group (or game, for segments)
are left out of the comparisons, as the original notebook's group-by did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.quantiles import exact_quantiles
from reelbook.sources import tables

METRICS = ("spins", "mean_wager", "spend")
FRAME_COLUMNS = tables.AB_COLUMNS
QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_STATS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def table_shape(frame: DataFrame) -> DataFrame:
    return frame.agg(F.count(F.lit(1)).alias("rows"),
                     F.lit(len(frame.columns)).cast("long").alias("columns"))


def _long_metrics(frame: DataFrame) -> DataFrame:
    cast = frame.select(*[F.col(m).cast("double").alias(m) for m in METRICS])
    return cast.unpivot([], list(METRICS), "metric", "value")


def profile_describe(frame: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per metric."""
    long = _long_metrics(frame)
    base = long.groupBy("metric").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, "metric", "value", QUARTILES)
    wide = quart.groupBy("metric").agg(
        *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
          for q, name in zip(QUARTILES, ("p25", "p50", "p75"))])
    names = frame.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    out = names.join(base, "metric", "left").join(wide, "metric", "left")
    return out.select("metric", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_quartiles(frame: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from ``percentile_approx``: rank error at most ``n / accuracy``."""
    long = _long_metrics(frame).filter(F.col("value").isNotNull())
    got = long.groupBy("metric").agg(
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("qs"))
    names = frame.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    return names.join(got, "metric", "left").select(
        "metric", *[F.col("qs")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def unique_players(frame: DataFrame) -> DataFrame:
    """Rows and distinct players overall (null group) and per non-null group."""
    counts = (F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("unique_players"))
    groups = frame.filter(F.col("group_name").isNotNull()).groupBy("group_name").agg(*counts)
    overall = frame.agg(*counts)  # one row also for an empty frame
    return groups.unionByName(overall.withColumn("group_name", F.lit(None).cast("string")))


def players_in_both_groups(frame: DataFrame) -> DataFrame:
    return (frame.groupBy("player_id")
            .agg(F.count_distinct("group_name").alias("groups"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def _totals(frame: DataFrame, keys: list[str]) -> DataFrame:
    scoped = frame
    for k in keys:
        scoped = scoped.filter(F.col(k).isNotNull())
    return scoped.groupBy(*keys).agg(
        F.coalesce(F.sum("spins"), F.lit(0)).cast("long").alias("spins"),
        F.coalesce(F.sum("mean_wager"), F.lit(0.0)).alias("mean_wager"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))


def _means(frame: DataFrame, keys: list[str]) -> DataFrame:
    scoped = frame
    for k in keys:
        scoped = scoped.filter(F.col(k).isNotNull())
    return scoped.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in METRICS])


def group_totals(frame: DataFrame) -> DataFrame:
    return _totals(frame, ["group_name"])


def group_means(frame: DataFrame) -> DataFrame:
    return _means(frame, ["group_name"])


def segment_totals(frame: DataFrame) -> DataFrame:
    return _totals(frame, ["group_name", "preferred_game"])


def segment_means(frame: DataFrame) -> DataFrame:
    return _means(frame, ["group_name", "preferred_game"])


def preview(frame: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows by all columns, nulls first; a distributed top-n."""
    return frame.orderBy(*[F.col(c).asc_nulls_first() for c in FRAME_COLUMNS]).limit(n)


def _section(df: DataFrame, section: str, group=None, game=None, metric=None, stat=None,
             value=None) -> DataFrame:
    """Project one section into the long layout; arguments are Columns or None."""
    def text(c):
        return (c if c is not None else F.lit(None)).cast("string")
    return df.select(F.lit(section).alias("section"), text(group).alias("group_name"),
                     text(game).alias("preferred_game"), text(metric).alias("metric"),
                     text(stat).alias("stat"), value.cast("double").alias("value"))


def _stack_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    cast = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in METRICS])
    return cast.unpivot(keys, list(METRICS), "metric", "value")


def _grain_sections(frame: DataFrame) -> DataFrame:
    """Group and segment sums and means from one grouping-sets aggregation.

    Both grains come out of a single shuffle; rows whose group (or game, for the
    segment grain) is null are dropped afterwards, as in the separate jobs.
    """
    grouped = frame.filter(F.col("group_name").isNotNull()).groupingSets(
        [["group_name"], ["group_name", "preferred_game"]], "group_name", "preferred_game")
    aggs = []
    for m in METRICS:
        zero = F.lit(0).cast("long") if m == "spins" else F.lit(0.0)
        aggs += [F.coalesce(F.sum(m), zero).cast("double").alias(f"sum_{m}"),
                 F.avg(m).alias(f"mean_{m}")]
    wide = grouped.agg(*aggs, F.grouping("preferred_game").alias("__group_only"))
    wide = wide.filter((F.col("__group_only") == 1) | F.col("preferred_game").isNotNull())
    cols = [f"{stat}_{m}" for stat in ("sum", "mean") for m in METRICS]
    long = wide.unpivot(["group_name", "preferred_game", "__group_only"], cols, "__key", "value")
    stat = F.split(F.col("__key"), "_", 2)
    section = F.concat(F.when(F.col("__group_only") == 1, F.lit("group_")).otherwise(
        F.lit("segment_")), stat[0])
    game = F.when(F.col("__group_only") == 0, F.col("preferred_game"))
    return long.select(section.alias("section"), F.col("group_name").cast("string"),
                       game.cast("string").alias("preferred_game"),
                       stat[1].alias("metric"), stat[0].alias("stat"),
                       F.col("value").cast("double").alias("value"))


def experiment_summary(frame: DataFrame) -> DataFrame:
    """Every statistic above in one long table keyed by section, group, game, metric, stat."""
    shape = table_shape(frame).select(
        F.col("rows").cast("double").alias("rows"), F.col("columns").cast("double").alias("columns"))
    shape_long = shape.unpivot([], ["rows", "columns"], "stat", "value")
    parts = [_section(shape_long, "shape", stat=F.col("stat"), value=F.col("value"))]
    desc = profile_describe(frame).select(
        "metric", *[F.col(s).cast("double").alias(s) for s in DESCRIBE_STATS])
    desc_long = desc.unpivot(["metric"], list(DESCRIBE_STATS), "stat", "value")
    parts.append(_section(desc_long, "describe", metric=F.col("metric"), stat=F.col("stat"),
                          value=F.col("value")))
    uniq = unique_players(frame)
    parts.append(_section(uniq, "unique", group=F.col("group_name"),
                          stat=F.lit("unique_players"), value=F.col("unique_players")))
    parts.append(_grain_sections(frame))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.ab_players(spark, base_dir)


def query_ab_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_shape(_frame(spark, base_dir))


def query_ab_profile_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_describe(_frame(spark, base_dir))


def query_approx_ab_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quartiles(_frame(spark, base_dir))


def query_ab_unique_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_players(_frame(spark, base_dir))


def query_ab_players_in_both_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return players_in_both_groups(_frame(spark, base_dir))


def query_ab_group_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_totals(_frame(spark, base_dir))


def query_ab_group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_means(_frame(spark, base_dir))


def query_ab_segment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_totals(_frame(spark, base_dir))


def query_ab_segment_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_means(_frame(spark, base_dir))


def query_ab_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return preview(_frame(spark, base_dir))


def query_ab_test_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment_summary(_frame(spark, base_dir))
