import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, spark_rows
from reelbook.operators.quantiles import exact_quantiles
from reelbook.plans import experiments, experiments_sql
from reelbook.sources import tables

CASES = [
    ("query_ab_table_shape", experiments_sql.TABLE_SHAPE_SQL),
    ("query_ab_profile_describe", experiments_sql.PROFILE_DESCRIBE_SQL),
    ("query_ab_unique_players", experiments_sql.UNIQUE_PLAYERS_SQL),
    ("query_ab_players_in_both_groups", experiments_sql.PLAYERS_IN_BOTH_GROUPS_SQL),
    ("query_ab_group_totals", experiments_sql.GROUP_TOTALS_SQL),
    ("query_ab_group_means", experiments_sql.GROUP_MEANS_SQL),
    ("query_ab_segment_totals", experiments_sql.SEGMENT_TOTALS_SQL),
    ("query_ab_segment_means", experiments_sql.SEGMENT_MEANS_SQL),
    ("query_ab_preview", experiments_sql.PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_ab_queries_match_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    got = spark_rows(getattr(experiments, query)(spark, base))
    want = duck_rows(sql, {"ab_players": tables.table_path(base, "ab_players")})
    assert_same_rows(got, want)


def test_quartiles_by_hand(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", None),
                                ("c", 4.0)], "k string, v double")
    got = {(r.k, r.q): r.quantile for r in exact_quantiles(df, "k", "v", [0.25, 0.5, 0.75]).collect()}
    assert got[("a", 0.25)] == pytest.approx(1.75)
    assert got[("a", 0.5)] == pytest.approx(2.5)
    assert got[("a", 0.75)] == pytest.approx(4.75)
    assert got[("c", 0.5)] == 4.0
    assert ("b", 0.5) not in got


def test_quartiles_with_tight_brackets_stay_exact(spark):
    # A low accuracy makes the approximate brackets wide or wrong; the result must not change.
    df = spark.range(0, 5000).select(F.lit("x").alias("k"), ((F.col("id") * 7919) % 5003).cast("double").alias("v"))
    import numpy as np
    values = np.array([float((i * 7919) % 5003) for i in range(5000)])
    for acc in (10, 100, 10_000):
        got = {r.q: r.quantile for r in exact_quantiles(df, "k", "v", [0.1, 0.5, 0.9], acc).collect()}
        for q in (0.1, 0.5, 0.9):
            assert got[q] == pytest.approx(float(np.quantile(values, q)))


def test_approx_quartiles_within_rank_error(spark, sf001):
    frame = tables.ab_players(spark, sf001)
    got = {r.metric: r for r in experiments.approx_quartiles(frame).collect()}
    pdf = frame.toPandas()
    import math
    for m in experiments.METRICS:
        vals = sorted(pdf[m].dropna().astype(float))
        n = len(vals)
        for q, name in zip((0.25, 0.5, 0.75), ("p25", "p50", "p75")):
            exact_rank = math.ceil(q * n)
            v = getattr(got[m], name)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_summary_sections_agree_with_parts(spark, sf001):
    frame = tables.ab_players(spark, sf001)
    summary = experiments.experiment_summary(frame)
    rows = summary.collect()
    keys = [(r.section, r.group_name, r.preferred_game, r.metric, r.stat) for r in rows]
    assert len(keys) == len(set(keys))
    by_key = {k: r.value for k, r in zip(keys, rows)}
    shape = experiments.table_shape(frame).first()
    assert by_key[("shape", None, None, None, "rows")] == shape.rows
    assert by_key[("shape", None, None, None, "columns")] == 6
    for r in experiments.group_totals(frame).collect():
        assert by_key[("group_sum", r.group_name, None, "spins", "sum")] == r.spins
    for r in experiments.unique_players(frame).collect():
        assert by_key[("unique", r.group_name, None, None, "unique_players")] == r.unique_players
    for r in experiments.profile_describe(frame).collect():
        assert by_key[("describe", None, None, r.metric, "p50")] == pytest.approx(r.p50)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_grain_sections_equal_separate_jobs(spark, request, folder):
    frame = tables.ab_players(spark, request.getfixturevalue(folder))
    rows = experiments.experiment_summary(frame).collect()
    got = {(r.section, r.group_name, r.preferred_game, r.metric, r.stat): r.value for r in rows
           if r.section.startswith(("group_", "segment_"))}
    want = {}
    for section, df, stat in (("group_sum", experiments.group_totals(frame), "sum"),
                              ("group_mean", experiments.group_means(frame), "mean"),
                              ("segment_sum", experiments.segment_totals(frame), "sum"),
                              ("segment_mean", experiments.segment_means(frame), "mean")):
        for r in df.collect():
            game = r.preferred_game if "preferred_game" in df.columns else None
            for m in experiments.METRICS:
                v = r[m]
                want[(section, r.group_name, game, m, stat)] = None if v is None else float(v)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == (pytest.approx(v) if v is not None else None), k


def test_quantiles_of_a_column_of_mostly_one_value(spark):
    values = [0.0] * 900 + [float(x) for x in range(1, 101)]
    frame = spark.createDataFrame([("spend", v) for v in values], "metric string, value double")
    got = {r.q: r.quantile for r in exact_quantiles(frame, "metric", "value", [0.25, 0.5, 0.9, 0.95]).collect()}
    assert got == {q: pytest.approx(float(np.quantile(values, q))) for q in got} and len(got) == 4


def test_unique_players_of_an_empty_frame(spark):
    empty = spark.createDataFrame([], "player_id long, group_name string")
    assert [tuple(r) for r in experiments.unique_players(empty).collect()] == [(None, 0, 0)]
