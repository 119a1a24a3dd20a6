import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, spark_rows
from reelbook.operators import runs
from reelbook.plans import awards, awards_sql
from reelbook.sources import tables

CASES = [
    ("query_sessionize_spins", awards_sql.SESSIONIZED_SPINS_SQL),
    ("query_free_spin_sessions", awards_sql.FREE_SPIN_SESSIONS_SQL),
    ("query_free_spin_awards_scheduled", awards_sql.SCHEDULED_AWARDS_SQL),
    ("query_free_spin_awards_procedure", awards_sql.PROCEDURE_AWARDS_SQL),
    ("query_free_spin_awards_file_order", awards_sql.FILE_ORDER_AWARDS_SQL),
    ("query_free_spin_best_closed", awards_sql.BEST_CLOSED_SQL),
    ("query_next_paid_spin", awards_sql.NEXT_PAID_SPIN_SQL),
    ("query_free_run_win_until_paid", awards_sql.FREE_RUN_WIN_UNTIL_PAID_SQL),
    ("query_players_without_award", awards_sql.PLAYERS_WITHOUT_AWARD_SQL),
    ("query_spin_kind_counts_per_player", awards_sql.SPIN_KIND_COUNTS_SQL),
    ("query_spin_log_shape", awards_sql.SPIN_LOG_SHAPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_award_queries_match_single_window_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    got = spark_rows(getattr(awards, query)(spark, base))
    want = duck_rows(sql, {"spin_history": tables.table_path(base, "spin_history")})
    assert_same_rows(got, want)


def _hand_spins(spark):
    # Spins made up for the test: (player, second, bet, win); line_no follows the list order.
    rows = [
        (1, 1, 10, 100), (1, 2, 0, 5), (1, 3, 0, 7), (1, 4, 10, 0), (1, 5, 0, 20), (1, 6, 10, 0),
        (2, 1, 10, 50),
        (3, 1, 10, 0), (3, 2, 0, 4), (3, 3, 0, 6),
        (4, 1, 0, 3), (4, 2, None, 100), (4, 3, 0, 4), (4, 4, 10, 0),
        (5, 1, None, 9),
        (6, 1, 0, None), (6, 2, 10, 0),
        (7, 1, 0, -5), (7, 2, 10, 0),
        (8, 1, 0, 2), (8, 3, 0, 3), (8, 2, 10, 0),
    ]
    data = [(i, p, f"2022-11-14 00:00:{s:02d}", b, w) for i, (p, s, b, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "line_no long, id long, t string, play_bet long, play_win int")
    return df.select("line_no", "id", F.to_timestamp_ntz("t").alias("event_time"), "play_bet",
                     F.col("play_win").cast("decimal(20,5)").alias("play_win"))


def _best(df, id_col, value_col, divide=1):
    return {r[0]: (None if r[1] is None else float(r[1]) / divide)
            for r in df.select(id_col, value_col).collect()}


def test_variant_table_by_hand(spark):
    spins = _hand_spins(spark)
    procedure = _best(awards.procedure_awards(spins, 1), "PlayerId", "ChipsAwarded", 3)
    closed = _best(awards.best_closed(spins, 1), "id", "best")
    scheduled = _best(awards.scheduled_awards(spins, 1), "PlayerId", "ChipsAwarded", 3)
    file_order = _best(awards.file_order_awards(spins, 2), "PlayerId", "ChipsAwarded", 3)
    assert procedure == {1: 20, 2: 0, 3: 10, 4: 7, 6: 0, 7: 0, 8: 3}
    assert closed == {1: 20, 3: None, 4: 107, 7: -5, 8: 2}
    assert scheduled == {1: 20, 2: 0, 3: 10, 4: 4, 5: 0, 6: 0, 7: -5, 8: 3}
    assert file_order == {1: 20, 3: 10, 4: 4, 6: 0, 7: -5, 8: 5}


@pytest.mark.parametrize("slice_seconds", [1, 7, 86400 * 30])
def test_sessionize_same_for_any_slice(spark, sf0001, slice_seconds):
    spins = tables.spin_history(spark, sf0001)
    got = spark_rows(runs.sessionize(spins, slice_seconds))
    want = duck_rows(awards_sql.SESSIONIZED_SPINS_SQL,
                     {"spin_history": tables.table_path(sf0001, "spin_history")})
    assert_same_rows(got, want)


def test_payout_rounding(spark):
    best = spark.createDataFrame([(1, "18750000")], "id long, best string").select(
        "id", F.col("best").cast("decimal(38,5)").alias("best"))
    chips = best.select((F.col("best") * 3).cast("decimal(38,5)").alias("c")).first()[0]
    assert float(chips) == 56_250_000
    exact = awards._awards_exact_dollars(best).first()
    assert exact.DollarsAwarded == pytest.approx(5.625)


def test_awards_csv_round_trip(spark, sf0001, scratch_dir):
    result = awards.scheduled_awards(tables.spin_history(spark, sf0001))
    out = f"{scratch_dir}/awards"
    awards.write_awards_csv(result, out)
    awards.write_awards_csv(result, out)
    back = awards.read_awards_csv(spark, out)
    assert_same_rows(spark_rows(back), spark_rows(result))
    import glob
    parts = glob.glob(f"{out}/part-*.csv")
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "PlayerId,ChipsAwarded,DollarsAwarded"
    ids = [int(x.split(",")[0]) for x in lines[1:]]
    assert ids == sorted(ids)


def test_procedure_dollars_round_once(spark):
    """Made-up spins: an award just below half a cent pays nothing, half a cent pays one."""
    rows = [(1, "16666.66666"), (2, "16666.66667")]
    spins = spark.createDataFrame(
        [row for i, win in rows for row in ((1, i, "2022-11-14 10:00:00", 0, win), (2, i, "2022-11-14 10:00:01", 5, "0"))],
        "line_no long, id long, event_time string, play_bet long, play_win string").select(
        "line_no", "id", F.col("event_time").cast("timestamp_ntz").alias("event_time"), "play_bet",
        F.col("play_win").cast("decimal(20,5)").alias("play_win"))
    paid = {r.PlayerId: (float(r.ChipsAwarded), float(r.DollarsAwarded)) for r in awards.procedure_awards(spins).collect()}
    assert paid == {1: (49999.99998, 0.0), 2: (50000.00001, 0.01)}


def test_award_cost_pays_each_player_once_a_day(spark, sf0001):
    spins = tables.spin_history(spark, sf0001)
    cost = {r.event_date: r.ChipsAwarded for r in awards.award_cost_by_day(spins).collect()}
    best = {}
    for s in runs.free_sessions(runs.sessionize(spins)).collect():
        key = (s.end_time.date(), s.id)
        best[key] = max(best.get(key, s.total_win), s.total_win)
    want = {r.d: 0 for r in spins.select(F.to_date("event_time").alias("d")).distinct().collect()}
    for (day, _), total in best.items():
        want[day] += 3 * total
    assert cost == want


def test_closed_wins_shuffle_the_spins_once(spark):
    spins = spark.range(50, numPartitions=4).selectExpr(
        "id AS line_no", "id % 3 AS id", "timestamp_ntz'2022-11-14' + make_dt_interval(0, 0, 0, id) AS event_time",
        "id % 4 AS play_bet", "CAST(id AS DECIMAL(20,5)) AS play_win")
    best = awards.best_closed(spins, slice_seconds=7)
    plan = best._jdf.queryExecution().executedPlan().toString()
    # The spins (in two places, done once), the slices' summaries twice, and the players.
    assert plan.count("Exchange") <= 5
    assert {r.id: int(r.best) for r in best.collect()} == {0: 36, 1: 40, 2: 44}
    assert "ReusedExchange" in best._jdf.queryExecution().executedPlan().toString()
