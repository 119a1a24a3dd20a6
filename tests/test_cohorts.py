import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, spark_rows
from reelbook.functions.numbers import percent_half_up
from reelbook.plans import cohorts, cohorts_sql
from reelbook.sources import tables

CASES = [
    ("query_cohort_retention_arpi", cohorts_sql.COHORT_RETENTION_ARPI_SQL),
    ("query_cohort_retention_arpi_rows", cohorts_sql.COHORT_RETENTION_ARPI_ROWS_SQL),
    ("query_cohort_retention_arpi_numeric_dates", cohorts_sql.COHORT_RETENTION_ARPI_NUMERIC_DATES_SQL),
    ("query_player_cohort_facts", cohorts_sql.PLAYER_COHORT_FACTS_SQL),
    ("query_cohort_retention_curve", cohorts_sql.COHORT_RETENTION_CURVE_SQL),
    ("query_cohort_arpi_curve", cohorts_sql.COHORT_ARPI_CURVE_SQL),
]


@pytest.fixture(scope="module")
def login_views(spark, sf001, odd, tmp_path_factory):
    """Valid login records written to Parquet so DuckDB can read the same rows."""
    out = {}
    for name, base in (("sf001", sf001), ("odd", odd)):
        path = str(tmp_path_factory.mktemp(f"logins-{name}") / "logins.parquet")
        cohorts.logins_from_lines(tables.login_lines(spark, base)).coalesce(1) \
            .write.parquet(path)
        out[name] = (base, f"{path}/*.parquet")
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_cohort_queries_match_sql(spark, login_views, folder, query, sql):
    base, logins_path = login_views[folder]
    got = spark_rows(getattr(cohorts, query)(spark, base))
    want = duck_rows(sql, {"logins": logins_path})
    assert_same_rows(got, want)


def _hand_logins(spark):
    # Logins made up for the test: (player, login day, install day, revenue).
    rows = [
        (1, "2020-01-01", "2020-01-01", 1), (1, "2020-01-04", "2020-01-01", 2),
        (1, "2020-01-08", "2020-01-01", 4), (1, "2020-01-09", "2020-01-01", 8),
        (2, "2020-01-01", "2020-01-01", 0),
        (3, "2019-12-30", "2019-12-30", 1), (3, "2020-01-02", "2019-12-30", 2),
    ]
    df = spark.createDataFrame(rows, "id long, login string, install string, rev int")
    return df.select("id", F.to_timestamp_ntz("login").alias("login_date"),
                     F.to_timestamp_ntz("install").alias("install_date"),
                     F.col("rev").cast("decimal(20,6)").alias("revenue"))


def test_both_weightings_and_month_boundary(spark):
    logins = _hand_logins(spark)
    per_player = {r.install_date: (r.retention_D3, r.ARPI_D7)
                  for r in cohorts.cohort_retention_arpi(logins).collect()}
    per_row = {r.install_date: (r.retention_D3, r.ARPI_D7)
               for r in cohorts.cohort_retention_arpi_rows(logins).collect()}
    assert per_player[dt.date(2019, 12, 30)] == (100.0, 3.0)
    assert per_player[dt.date(2020, 1, 1)] == (50.0, 3.5)
    assert per_row[dt.date(2019, 12, 30)] == (100.0, 3.0)
    assert per_row[dt.date(2020, 1, 1)] == (80.0, pytest.approx(5.6))
    numeric = {r.install_date: (r.retention_D3, r.ARPI_D7)
               for r in cohorts.cohort_retention_arpi_numeric_dates(logins).collect()}
    # 20191230 + 3 is no date, and the spend window stops at 31 December.
    assert numeric[dt.date(2019, 12, 30)] == (0.0, 1.0)


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 16)], "a long, b long")
    got = [r[0] for r in df.select(percent_half_up(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 33.33, 66.67, 6.25]
