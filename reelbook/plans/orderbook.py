"""Top-of-book (L1) reconstruction from the level-3 order-book feed.

Events arrive out of sequence and sometimes twice; each book is applied from its
start in consecutive sequence order up to its first gap. Orders are keyed by
side and order id; a level's depth is the sum of its resting quantities. After
every event the best bid is the highest BUY level with non-zero depth and the
best ask the lowest SELL level; L1 emits a quote whenever the two-sided quote
changes. A DELETE or TRADE of an unknown order fails the job by default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.numbers import block_bucket
from reelbook.operators import book
from reelbook.operators.ordered import neighbor_values
from reelbook.session import materialize, run_dir
from reelbook.sources import files, tables


@dataclass
class BookViews:
    """The intermediate frames of one reconstruction, built lazily."""
    applied: DataFrame
    states: DataFrame
    changes: DataFrame
    history: DataFrame


def build(raw: DataFrame, skip_unknown: bool = False, block: int = book.DEFAULT_BLOCK,
          start_seq: DataFrame | None = None) -> BookViews:
    applied = book.resequence(book.normalize(raw), start_seq)
    states = book.order_states(applied, skip_unknown)
    changes = book.level_changes(states)
    history = book.depth_history(changes, block)
    return BookViews(applied, states, changes, history)


def top_of_book(views: BookViews, block: int = book.DEFAULT_BLOCK,
                sweep: tuple[int, ...] = book.DEFAULT_SWEEP) -> DataFrame:
    """Best bid and ask after every applied event."""
    changes = _stored_changes(views)
    return book.best_quotes(book.live_intervals(changes, block), views.applied, sweep, book.sweep_tasks(changes))


def _stored_changes(views: BookViews) -> DataFrame:
    # Several branches scan the changes; stored, the order states behind them are derived once.
    return materialize(views.changes, "level-changes")


def l3_to_l1(raw: DataFrame, skip_unknown: bool = False, block: int = book.DEFAULT_BLOCK,
             sweep: tuple[int, ...] = book.DEFAULT_SWEEP) -> DataFrame:
    # Quotes can change only where a level does.
    changes = _stored_changes(build(raw, skip_unknown, block))
    tops = book.best_quotes(book.live_intervals(changes, block), changes, sweep, book.sweep_tasks(changes))
    return book.quote_changes(materialize(tops, "book-tops"), block)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.l3_events(spark, base_dir)


def query_normalize_l3_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return book.normalize(_raw(spark, base_dir))


def query_l3_sequence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return book.sequence_audit(_raw(spark, base_dir).select("book", "seq_num"))


def query_l3_resequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return book.resequence(book.normalize(_raw(spark, base_dir))).select(*book.EVENT_COLUMNS)


def query_level_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    views = build(_raw(spark, base_dir))
    return views.changes.select("book", "seq_num", "side", "price", "delta")


def query_price_level_depth_history(spark: SparkSession, base_dir: str) -> DataFrame:
    views = build(_raw(spark, base_dir))
    return views.history.select("book", "side", "price", "seq_num", "depth")


def query_book_top_after_each_event(spark: SparkSession, base_dir: str) -> DataFrame:
    tops = top_of_book(build(_raw(spark, base_dir)))
    return tops.select("book", "seq_num", "time", "bid_price", "bid_size", "ask_price",
                       "ask_size")


def query_l3_to_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the quotes, store them per book in seq order, and read them back."""
    out = run_dir(spark, "l1-quotes")
    book.write_quotes(l3_to_l1(_raw(spark, base_dir)), out)
    stored = spark.read.schema(book.QUOTES_TABLE_SCHEMA).parquet(out)
    return stored.select("book", "time", "bid_price", "ask_price", "bid_size", "ask_size",
                         "seq_num")


def query_book_depth_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return book.final_depth(build(_raw(spark, base_dir)).history)


def query_order_final_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return book.final_orders(build(_raw(spark, base_dir)).states)


def query_l1_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one L1 CSV per book below the shared folder and read the lines back."""
    events = _raw(spark, base_dir)
    lines = book.l1_lines(l3_to_l1(events), events)
    out = run_dir(spark, "l1-csv")
    book.write_l1_csv(lines, out)
    return book.read_l1_lines(spark, out)


def l3_files_to_l1_files(spark: SparkSession, l3_path: str, l1_path: str,
                         skip_unknown: bool = False) -> DataFrame:
    """Rebuild the quotes of L3 CSV files, one per ``book=<name>`` folder, as L1 CSV files.

    Every book gets one file, header first, also a book without quotes. Returns the quotes
    that the files hold.
    """
    events = files.read_l3_folder(spark, l3_path)
    book.write_l1_csv(book.l1_lines(l3_to_l1(events, skip_unknown), events), l1_path)
    return book.read_l1_csv(spark, l1_path)


def trade_costs(raw: DataFrame) -> DataFrame:
    """Per book and side of the resting order: how far from the best price trades were made.

    A trade's best price is the best on its side just before it. ``qty_at_best`` was traded at
    that price; ``avg_distance`` weighs each trade's distance from it by quantity. Trades on an
    empty side only count in ``trades`` and ``qty``.
    """
    states = materialize(build(raw).states, "order-states")
    changes = materialize(book.level_changes(states), "level-changes")
    trades = states.filter("op = 'TRADE'").select("book", "side", "pos", "seq_num", "time", "price", "qty")
    before = book.best_quotes(book.live_intervals(changes), trades.withColumn("pos", F.col("pos") - 1),
                              tasks=book.sweep_tasks(changes))
    buy = F.col("side") == book.BUY
    priced = trades.join(before.select("book", "seq_num", "bid_price", "ask_price"), ["book", "seq_num"])
    best = F.when(buy, F.col("bid_price")).otherwise(F.col("ask_price"))
    distance = F.when(buy, best - F.col("price")).otherwise(F.col("price") - best)
    known = F.when(best.isNotNull(), F.col("qty"))
    return priced.groupBy("book", "side").agg(
        F.count("*").alias("trades"), F.sum("qty").alias("qty"),
        F.coalesce(F.sum(F.when(F.col("price") == best, F.col("qty"))), F.lit(0)).alias("qty_at_best"),
        F.try_divide(F.sum(distance * F.col("qty")), F.sum(known)).alias("avg_distance"))


def query_trade_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade_costs(_raw(spark, base_dir))


def spread_profile(quotes: DataFrame) -> DataFrame:
    """Per book and UTC minute: quote changes and the spread they quoted."""
    minute = F.date_trunc("minute", F.col("time"))
    spread = F.col("ask_price") - F.col("bid_price")
    return quotes.groupBy("book", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(spread).alias("mean_spread"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.avg(F.col("bid_size") + F.col("ask_size")).alias("mean_top_size"))


def order_lifetimes(states: DataFrame) -> DataFrame:
    """Per order: span, events by kind, quantity traded and how it ended.

    ``ended`` is ``deleted`` when a DELETE removed it last, ``filled`` when it
    rests with nothing left, else ``resting``.
    """
    last = F.max(F.struct("pos", "exists_after", "qty_after", "op")).alias("__last")
    out = states.groupBy("book", "side", "order_id").agg(
        F.min("seq_num").alias("first_seq"), F.max("seq_num").alias("last_seq"),
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("op") == "UPDATE").cast("long")).alias("updates"),
        F.sum((F.col("op") == "TRADE").cast("long")).alias("trades"),
        F.sum(F.when(F.col("op") == "TRADE", F.col("qty")).otherwise(F.lit(0)))
        .cast("long").alias("traded_qty"),
        last)
    ended = (F.when(~F.col("__last.exists_after"), F.lit("deleted"))
             .when(F.col("__last.qty_after") == 0, F.lit("filled"))
             .otherwise(F.lit("resting")))
    return out.select("book", "side", "order_id", "first_seq", "last_seq", "events", "updates",
                      "trades", "traded_qty", ended.alias("ended"))


def query_l1_spread_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_profile(l3_to_l1(_raw(spark, base_dir)))


def query_order_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_lifetimes(build(_raw(spark, base_dir)).states)


def time_weighted_spread(quotes: DataFrame, block: int = book.DEFAULT_BLOCK) -> DataFrame:
    """Per book and UTC minute: the spread weighted by how long each quote stood.

    A quote stands from its time until the book's next quote; the book's last
    quote has no known end and is left out. A quote standing across minutes is
    split over them. ``seconds`` is the quoted time covered in the minute.
    """
    nxt = neighbor_values(quotes, ["book"], ["pos"], block_bucket(F.col("pos"), block), ["time"],
                          direction="next")
    spans = nxt.filter(F.col("next_exists") & (F.col("next_time") > F.col("time")))
    first = F.date_trunc("minute", F.col("time"))
    last = F.date_trunc("minute", F.col("next_time") - F.expr("INTERVAL 1 MICROSECOND"))
    minutes = spans.select(
        "book", "time", "next_time", (F.col("ask_price") - F.col("bid_price")).alias("spread"),
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    lo = F.greatest(F.col("time"), F.col("minute"))
    hi = F.least(F.col("next_time"), F.col("minute") + F.expr("INTERVAL 1 MINUTE"))
    overlap = ((F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(1e6)).alias("overlap")
    parts = minutes.select("book", "minute", "spread", overlap)
    return parts.groupBy("book", "minute").agg(
        (F.sum(F.col("spread") * F.col("overlap")) / F.sum("overlap")).alias("weighted_spread"),
        F.sum("overlap").alias("seconds"))


def query_l1_time_weighted_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_weighted_spread(l3_to_l1(_raw(spark, base_dir)))
