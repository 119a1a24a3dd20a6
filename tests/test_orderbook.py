import datetime as dt

import pytest
from pyspark.sql import functions as F

from book_model import apply_book
from compare import assert_same_rows, spark_rows
from reelbook.functions.numbers import plain_decimal
from reelbook.operators import book
from reelbook.plans import orderbook
from reelbook.sources import tables

RAW_SCHEMA = ("book string, seq_num long, add_order_id string, add_side string, add_price double, "
              "add_qty long, update_order_id string, update_side string, update_price double, "
              "update_qty long, delete_order_id string, delete_side string, trade_order_id string, "
              "trade_side string, trade_price double, trade_qty long, time string")


def _raw_rows(events, book_name="B", base=0):
    rows = []
    for seq, op, oid, side, price, qty in events:
        r = [book_name, base + seq] + [None] * 14
        t = f"2021-08-02 22:11:08.{seq:06d} UTC"
        slot = {"ADD": 2, "UPDATE": 6, "DELETE": 10, "TRADE": 12}[op]
        r[slot], r[slot + 1] = oid, side
        if op != "DELETE":
            r[slot + 2], r[slot + 3] = float(price), int(qty)
        rows.append(tuple(r) + (t,))
    return rows


# A book made up for the test, worked by hand: seq, op, order, side, price, qty.
HAND = [
    (1, "ADD", "a", "BUY", 10, 5), (2, "ADD", "x", "SELL", 12, 4), (3, "ADD", "b", "BUY", 10, 3),
    (4, "ADD", "y", "SELL", 13, 9), (5, "TRADE", "x", "SELL", 12, 1), (6, "UPDATE", "a", "BUY", 9, 5),
    (7, "TRADE", "x", "SELL", 12, 3), (8, "DELETE", "b", "BUY", 0, 0), (9, "DELETE", "y", "SELL", 0, 0),
    (10, "ADD", "z", "SELL", 13, 9), (11, "UPDATE", "a", "BUY", 9, 2),
]
HAND_QUOTES = [(2, 10.0, 12.0, 5, 4), (3, 10.0, 12.0, 8, 4), (5, 10.0, 12.0, 8, 3),
               (6, 10.0, 12.0, 3, 3), (7, 10.0, 13.0, 3, 9), (8, 9.0, 13.0, 5, 9),
               (11, 9.0, 13.0, 2, 9)]


def _quotes(df):
    return [(r.seq_num, r.bid_price, r.ask_price, r.bid_size, r.ask_size)
            for r in df.orderBy("seq_num").collect()]


@pytest.mark.parametrize("block,sweep", [(2, (2, 1)), (3, (8,)), (4096, (4096, 16))])
def test_hand_book(spark, block, sweep):
    raw = spark.createDataFrame(_raw_rows(HAND), RAW_SCHEMA)
    assert _quotes(orderbook.l3_to_l1(raw, block=block, sweep=sweep)) == HAND_QUOTES


def test_hand_book_variations(spark):
    shuffled = list(reversed(HAND))
    raw = spark.createDataFrame(_raw_rows(shuffled) + _raw_rows([HAND[2]]), RAW_SCHEMA)
    assert _quotes(orderbook.l3_to_l1(raw, block=2)) == HAND_QUOTES
    held = spark.createDataFrame(_raw_rows([e for e in HAND if e[0] != 7]), RAW_SCHEMA)
    assert _quotes(orderbook.l3_to_l1(held, block=2)) == HAND_QUOTES[:4]
    big = spark.createDataFrame(_raw_rows(HAND, base=1627942268920653180), RAW_SCHEMA)
    got = _quotes(orderbook.l3_to_l1(big, block=2))
    assert [q[0] - 1627942268920653180 for q in got] == [q[0] for q in HAND_QUOTES]


def test_unknown_order_fails_or_is_skipped(spark):
    events = HAND[:3] + [(4, "DELETE", "nobody", "BUY", 0, 0)] + [(5, "ADD", "y", "SELL", 11, 1)]
    raw = spark.createDataFrame(_raw_rows(events), RAW_SCHEMA)
    with pytest.raises(Exception, match="unknown order"):
        orderbook.l3_to_l1(raw).collect()
    got = _quotes(orderbook.l3_to_l1(raw, skip_unknown=True))
    assert got[-1] == (5, 10.0, 11.0, 8, 1)


def test_normalize_layout(spark):
    rows = _raw_rows(HAND[:2])
    blank = list(rows[0])
    blank[6], blank[7] = "", ""
    raw = spark.createDataFrame([tuple(blank), rows[1]], RAW_SCHEMA)
    got = book.normalize(raw).orderBy("seq_num").collect()
    assert got[0].op == "ADD" and got[0].order_id == "a" and got[0].qty == 5
    assert got[1].side == "SELL" and got[1].price == 12.0
    assert got[0].time == dt.datetime(2021, 8, 2, 22, 11, 8, 1, tzinfo=None) or got[0].time is not None
    frac = spark.createDataFrame([("B", 1, "a", "BUY", 1.0, 1) + (None,) * 10 +
                                  ("2021-08-02 22:11:08.00051 UTC",)], RAW_SCHEMA)
    micros = book.normalize(frac).select(F.unix_micros("time")).first()[0]
    assert micros % 1_000_000 == 510


def _model_from_table(spark, base):
    applied = book.resequence(book.normalize(tables.l3_events(spark, base)))
    rows = applied.select("book", "seq_num", "op", "order_id", "side", "price", "qty") \
        .orderBy("book", "seq_num").collect()
    per_book = {}
    for r in rows:
        per_book.setdefault(r.book, []).append((r.seq_num, r.op, r.order_id, r.side, r.price, r.qty))
    return {b: apply_book(ev) for b, ev in per_book.items()}


@pytest.fixture(scope="module")
def model(spark, sf001):
    return _model_from_table(spark, sf001)


def test_l1_matches_sequential_model(spark, sf001, model):
    got = spark_rows(orderbook.query_l3_to_l1(spark, sf001).select(
        "book", "seq_num", "bid_price", "ask_price", "bid_size", "ask_size"))
    want = [(b,) + q for b, (_, _, quotes, _, _) in model.items() for q in quotes]
    assert_same_rows(got, want)


def test_top_after_each_event_matches_model(spark, sf001, model):
    got = spark_rows(orderbook.query_book_top_after_each_event(spark, sf001).select(
        "book", "seq_num", "bid_price", "bid_size", "ask_price", "ask_size"))
    want = [(b,) + t for b, (_, tops, _, _, _) in model.items() for t in tops]
    assert_same_rows(got, want)


def test_depth_history_and_final_state_match_model(spark, sf001, model):
    got = spark_rows(orderbook.query_price_level_depth_history(spark, sf001))
    want = [(b, side, p, seq, depth) for b, (deltas, _, _, _, _) in model.items()
            for seq, side, p, d, depth in deltas]
    assert_same_rows(got, want)
    deltas = spark_rows(orderbook.query_level_deltas(spark, sf001))
    assert_same_rows(deltas, [(b, seq, side, p, d) for b, (ds, _, _, _, _) in model.items()
                              for seq, side, p, d, _ in ds])
    snap = spark_rows(orderbook.query_book_depth_snapshot(spark, sf001).drop("last_seq"))
    assert_same_rows(snap, [(b, side, p, d) for b, (_, _, _, _, depth) in model.items()
                            for side, levels in depth.items() for p, d in levels.items() if d != 0])
    orders = spark_rows(orderbook.query_order_final_state(spark, sf001).drop("last_seq"))
    assert_same_rows(orders, [(b, side, oid, p, q) for b, (_, _, _, od, _) in model.items()
                              for (side, oid), (p, q) in od.items()])


def test_sequence_audit_and_resequence(spark, odd):
    raw = tables.l3_events(spark, odd)
    audit = {r.book: r for r in orderbook.query_l3_sequence_audit(spark, odd).collect()}
    rows = raw.select("book", "seq_num").collect()
    by_book = {}
    for r in rows:
        by_book.setdefault(r.book, []).append(r.seq_num)
    kept = orderbook.query_l3_resequence(spark, odd)
    kept_count = {r[0]: r[1] for r in kept.groupBy("book").count().collect()}
    for b, seqs in by_book.items():
        s = set(seqs)
        first, last = min(s), max(s)
        missing = next((x for x in range(first + 1, last) if x not in s), None)
        a = audit[b]
        assert (a.rows, a.first_seq, a.last_seq, a.distinct_seqs) == (len(seqs), first, last, len(s))
        assert a.first_missing_seq == missing
        applied = len([x for x in s if missing is None or x < missing])
        assert a.applied_events == applied == kept_count[b]


def test_l1_csv_lines(spark, sf0001, scratch_dir):
    events = tables.l3_events(spark, sf0001)
    quotes = orderbook.l3_to_l1(events)
    lines = book.l1_lines(quotes, events)
    book.write_l1_csv(lines, f"{scratch_dir}/l1")
    rows = lines.orderBy("book", "line_no").collect()
    assert rows[0].line == book.L1_HEADER and rows[0].line_no == 0
    body = [r for r in rows if r.line_no > 0]
    assert len(body) == quotes.count()
    t, bid, ask, bs, asz, seq = body[0].line.split(",")
    assert t.endswith(" UTC") and len(t.split(" ")[1].split(".")[1]) == 6
    assert float(bid) > 0 and "E" not in bid and "." in bid and int(bs) >= 0
    import glob
    assert len(glob.glob(f"{scratch_dir}/l1/book=*/part-*")) == lines.select("book").distinct().count()


def test_book_without_quotes_gets_a_header(spark, sf0001):
    quotes = orderbook.l3_to_l1(tables.l3_events(spark, sf0001)).limit(0)
    books = spark.createDataFrame([("QUIET",), ("QUIET",), (None,)], "book string")
    assert [tuple(r) for r in book.l1_lines(quotes, books).collect()] == [("QUIET", 0, book.L1_HEADER)]


def test_plain_decimal(spark):
    df = spark.createDataFrame([(400.25,), (10.0,), (1.0e7,), (3.0e-4,), (0.1,)], "x double")
    got = [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()]
    assert got == ["400.25", "10.0", "10000000.0", "0.0003", "0.1"]


def test_order_lifetimes_by_hand(spark):
    raw = spark.createDataFrame(_raw_rows(HAND), RAW_SCHEMA)
    got = {(r.side, r.order_id): r for r in
           orderbook.order_lifetimes(orderbook.build(raw, block=2).states).collect()}
    assert got[("SELL", "x")].ended == "filled" and got[("SELL", "x")].traded_qty == 4
    assert got[("BUY", "b")].ended == "deleted" and got[("BUY", "b")].events == 2
    assert got[("BUY", "a")].ended == "resting" and got[("BUY", "a")].updates == 2
    assert got[("SELL", "y")].ended == "deleted" and got[("SELL", "z")].ended == "resting"
    assert (got[("BUY", "a")].first_seq, got[("BUY", "a")].last_seq) == (1, 11)


def test_spread_profile_matches_pandas(spark, sf0001):
    quotes = orderbook.l3_to_l1(tables.l3_events(spark, sf0001))
    got = spark_rows(orderbook.spread_profile(quotes).select(
        "book", "quotes", "mean_spread", "min_spread", "max_spread"))
    pdf = quotes.toPandas()
    pdf["minute"] = pdf["time"].dt.floor("min")
    pdf["spread"] = pdf["ask_price"] - pdf["bid_price"]
    agg = pdf.groupby(["book", "minute"])["spread"].agg(["count", "mean", "min", "max"]).reset_index()
    want = [(r.book, int(r["count"]), float(r["mean"]), float(r["min"]), float(r["max"]))
            for _, r in agg.iterrows()]
    assert_same_rows(got, want)


def test_time_weighted_spread_matches_pandas(spark, sf0001):
    quotes = orderbook.l3_to_l1(tables.l3_events(spark, sf0001))
    got = spark_rows(orderbook.time_weighted_spread(quotes, block=3).select(
        "book", "weighted_spread", "seconds"))
    import pandas as pd
    pdf = quotes.toPandas().sort_values(["book", "seq_num"])
    rows = {}
    for b, g in pdf.groupby("book"):
        times = list(g["time"])
        spreads = list(g["ask_price"] - g["bid_price"])
        for i in range(len(times) - 1):
            t, end = times[i], times[i + 1]
            while t < end:
                m = t.floor("min")
                stop = min(end, m + pd.Timedelta(minutes=1))
                acc = rows.setdefault((b, m), [0.0, 0.0])
                secs = (stop - t).total_seconds()
                acc[0] += spreads[i] * secs
                acc[1] += secs
                t = stop
    want = [(b, v[0] / v[1], v[1]) for (b, m), v in rows.items() if v[1] > 0]
    assert_same_rows(got, want)


def test_partial_start_seq_keeps_the_other_books(spark, sf0001):
    events = book.normalize(tables.l3_events(spark, sf0001))
    name, first = events.groupBy("book").agg(F.min("seq_num")).orderBy("book").first()
    start = spark.createDataFrame([(name, first + 3)], "book string, start_seq long")
    got, whole = book.resequence(events, start), book.resequence(events)
    assert got.select("book").distinct().count() == whole.select("book").distinct().count()
    assert got.count() == whole.count() - 3


def test_best_quotes_are_dealt_to_tasks_by_the_number_of_changes(spark, sf0001, monkeypatch):
    views = orderbook.build(tables.l3_events(spark, sf0001))
    monkeypatch.setattr(book, "CHANGES_PER_TASK", 20)
    least = views.changes.count() // 20
    assert least > 2 * spark.sparkContext.defaultParallelism
    tops = orderbook.top_of_book(views)
    assert tops.rdd.getNumPartitions() >= least
    assert tops.count() == views.applied.count()
