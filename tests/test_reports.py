"""Weekly player flow and trade costs against plain Python, and the order book from file to file."""

import datetime as dt
import random
from collections import defaultdict

from book_model import apply_book
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from reelbook.operators import book
from reelbook.plans import cohorts, orderbook
from reelbook.sources import files, tables


def test_weekly_flow_equals_plain_sets(spark):
    """Logins made up for the test, with a week in which nobody plays."""
    rng = random.Random(2)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.choice([*range(20), *range(28, 60)])) for _ in range(150)]
    rows = [(rng.randint(1, 25), day) for day in days] + [(None, days[0]), (3, None), (4, days[1]), (4, days[1])]
    got = spark_rows(cohorts.weekly_flow(spark.createDataFrame(rows, "id long, login_date timestamp_ntz")))
    weeks = defaultdict(set)
    for player, day in rows:
        if player and day:
            weeks[(day - dt.timedelta(days=day.weekday())).date()].add(player)
    want, seen, before, week = [], set(), set(), min(weeks)
    while week <= max(weeks):
        now = weeks[week]
        want.append((week, len(now), len(now - seen), len(now & before), len((now & seen) - before), len(before - now)))
        seen, before, week = seen | now, now, week + dt.timedelta(days=7)
    assert_same_rows(got, want)
    assert cohorts.weekly_flow(spark.createDataFrame([], "id long, login_date timestamp_ntz")).count() == 0


def test_trade_costs_equal_a_sequential_book(spark, sf0001):
    raw = tables.l3_events(spark, sf0001)
    events = defaultdict(list)
    for e in book.resequence(book.normalize(raw)).orderBy("book", "seq_num").collect():
        events[e.book].append((e.seq_num, e.op, e.order_id, e.side, e.price, e.qty))
    sums = defaultdict(lambda: [0, 0, 0, 0.0, 0])
    for name, its in events.items():
        tops = apply_book(its)[1]
        for event, top in zip(its[1:], tops):
            if event[1] == "TRADE":
                _, _, _, side, price, qty = event
                best = top[1] if side == "BUY" else top[3]
                row = sums[name, side]
                row[0] += 1
                row[1] += qty
                if best is not None:
                    row[2] += qty * (price == best)
                    row[3] += qty * (best - price if side == "BUY" else price - best)
                    row[4] += qty
    want = [(*k, trades, qty, at_best, far / known if known else None)
            for k, (trades, qty, at_best, far, known) in sums.items()]
    assert_same_rows(spark_rows(orderbook.trade_costs(raw)), want)


def test_books_from_file_to_file(spark, sf0001, scratch_dir):
    raw = tables.l3_events(spark, sf0001)
    # A book, made up for the test, whose only event never makes a quote.
    quiet = raw.filter(F.col("add_side") == "BUY").limit(1).withColumn("book", F.lit("quiet / one"))
    files.write_l3_csv(raw.unionByName(quiet), f"{scratch_dir}/l3")
    got = orderbook.l3_files_to_l1_files(spark, f"{scratch_dir}/l3", f"{scratch_dir}/l1")
    assert_same_rows(spark_rows(got), spark_rows(orderbook.l3_to_l1(raw).select(*got.columns)))
    lines = book.read_l1_lines(spark, f"{scratch_dir}/l1")
    want = book.l1_lines(orderbook.l3_to_l1(raw), raw.unionByName(quiet))
    assert_same_rows(spark_rows(lines), spark_rows(want.select(*lines.columns)))
    assert lines.filter("book = 'quiet / one'").count() == 1
