"""Streams over small landing files that the tests write."""

import datetime as dt
import random
from pathlib import Path

from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from reelbook.operators import book

SCHEMA = ("book STRING, seq_num BIGINT, op STRING, order_id STRING, side STRING, time TIMESTAMP, "
          "price DOUBLE, qty BIGINT")


def _events(spark, name, numbers):
    """Orders made up for the test: buys and sells in turn, each at a price of its own."""
    n = F.col("seq_num")
    buy = n % 2 == 0
    return spark.createDataFrame([(i,) for i in numbers], "seq_num long").select(
        F.lit(name).alias("book"), "seq_num", F.lit("ADD").alias("op"),
        n.cast("string").alias("order_id"), F.when(buy, "BUY").otherwise("SELL").alias("side"),
        F.timestamp_seconds(n).alias("time"),
        F.when(buy, 100.0 + n).otherwise(900.0 - n).alias("price"), F.lit(1).cast("long").alias("qty"))


def test_first_missing_number_within_and_between_blocks(spark):
    numbers = {"whole": range(3, 20), "gap inside": [0, 1, 3, 4, 5], "gap between": [0, 1, 2, 3, 8, 9],
               "late start": [1, 2, 5, 6, 7, 9], "start missing": [1, 2, 6], "start after all": [1, 2]}
    events = None
    for name, found in numbers.items():
        part = _events(spark, name, found)
        events = part if events is None else events.unionByName(part)
    starts = spark.createDataFrame([("late start", 5), ("start missing", 4), ("start after all", 9)],
                                   "book string, start_seq long")
    blocks = book.sequence_blocks(events.unionByName(events), starts, width=4)
    found = {tuple(r) for r in blocks.select("book", "start_seq", "first_missing").collect()}
    assert found == {("whole", 3, 20), ("gap inside", 0, 2), ("gap between", 0, 4), ("late start", 5, 8),
                     ("start missing", 4, 4), ("start after all", 9, 9)}
