"""Order-book reconstruction from level-3 events, as DataFrame operators.

A book's events must be applied in sequence order, and one book can carry a
large share of the feed, so nothing here groups a whole book into one task:

* **resequencing** finds each book's first missing sequence number from the gaps
  within and between blocks of numbers;
* **order state** (price and remaining quantity after each event) comes from
  windows per ``(book, side, order_id)``, small groups, and yields the signed
  changes each event makes to price-level depth;
* **level depth** is a running sum per ``(book, side, price)`` in blocks of
  sequence positions stitched by per-block totals;
* **best bid and offer after every event** looks at blocks of positions. A level
  that is live through a whole block beats all worse ones there, so only the few
  levels near the top are followed from position to position. Blocks have a fixed
  size, so there are no hot keys and no pairs of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.numbers import block_bucket, plain_decimal
from reelbook.functions.times import parse_utc_text, utc_text
from reelbook.operators.ordered import neighbor_values, running_aggregate
from reelbook.sources.files import INDEX_BITS, line_position, write_book_files

EVENT_COLUMNS = ("book", "seq_num", "op", "order_id", "side", "time", "price", "qty")
BUY, SELL = "BUY", "SELL"
DEFAULT_BLOCK = 4096
# Sizes of the blocks of positions in which the best quotes are found.
DEFAULT_SWEEP = (4096, 16)
# Depth changes whose positions one task looks at for the best quotes.
CHANGES_PER_TASK = 1 << 17


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def normalize(raw: DataFrame) -> DataFrame:
    """Collapse the sparse ADD/UPDATE/DELETE/TRADE layout into one typed row per event."""
    op = (F.when(_filled("add_order_id"), F.lit("ADD"))
          .when(_filled("update_order_id"), F.lit("UPDATE"))
          .when(_filled("delete_order_id"), F.lit("DELETE"))
          .otherwise(F.lit("TRADE")))
    ids = ("add_order_id", "update_order_id", "delete_order_id", "trade_order_id")
    sides = ("add_side", "update_side", "delete_side", "trade_side")
    prices = ("add_price", "update_price", "trade_price")
    qtys = ("add_qty", "update_qty", "trade_qty")
    return raw.select(
        "book", "seq_num", op.alias("op"),
        F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in ids]).alias("order_id"),
        F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in sides]).alias("side"),
        parse_utc_text(F.col("time")).alias("time"),
        sum((F.coalesce(F.col(c), F.lit(0.0)) for c in prices), F.lit(0.0)).alias("price"),
        sum((F.coalesce(F.col(c), F.lit(0)) for c in qtys), F.lit(0)).cast("long").alias("qty"))


# Sequence numbers per block when looking for missing ones.
SEQUENCE_BLOCK = 1 << 16


def sequence_blocks(events: DataFrame, start_seq: DataFrame | None = None,
                    width: int = SEQUENCE_BLOCK) -> DataFrame:
    """Per block of a book's sequence numbers: the book's start and first missing number.

    ``start_seq`` is an optional frame ``(book, start_seq)``; a book it does not name starts
    at its smallest number. Missing numbers are found within blocks and between one block and
    the next, so a book is never ordered as a whole. Columns ``book, block, start_seq,
    first_missing``; ``first_missing`` is one past the last number when nothing is missing.
    """
    seq = F.col("seq_num")
    following = F.lead("seq_num").over(Window.partitionBy("book", "block").orderBy("seq_num"))
    gap = F.when(following > seq + 1, F.struct((seq + 1).alias("first"), (following - 1).alias("last")))
    blocks = (events.filter(seq.isNotNull()).select("book", block_bucket(seq, width).alias("block"), "seq_num")
              .withColumn("gap", gap).groupBy("book", "block")
              .agg(F.min("seq_num").alias("low"), F.max("seq_num").alias("high"),
                   F.collect_list("gap").alias("gaps")))
    whole = Window.partitionBy("book")
    blocks = blocks.select("*", F.min("low").over(whole).alias("start_seq"),
                           (F.lag("high").over(whole.orderBy("block")) + 1).alias("expected"))
    if start_seq is not None:
        given = start_seq.select("book", F.col("start_seq").alias("__given"))
        blocks = blocks.join(given, "book", "left").withColumn(
            "start_seq", F.coalesce("__given", "start_seq"))
    start = F.col("start_seq")
    between = F.struct(F.coalesce("expected", start).alias("first"), (F.col("low") - 1).alias("last"))
    missing = F.transform(
        F.filter(F.concat("gaps", F.array(between)), lambda g: (g.first <= g.last) & (g.last >= start)),
        lambda g: F.greatest(g.first, start))
    blocks = blocks.select("book", "block", "high", "start_seq", F.array_min(missing).alias("missing"))
    return blocks.select("book", "block", "start_seq", F.coalesce(
        F.min("missing").over(whole), F.greatest(F.max("high").over(whole) + 1, start)).alias("first_missing"))


def sequence_bounds(events: DataFrame, start_seq: DataFrame | None = None) -> DataFrame:
    """Per book: ``book, start_seq, first_missing, applied`` (the numbers between the two)."""
    bounds = sequence_blocks(events, start_seq).groupBy("book").agg(
        F.max("start_seq").alias("start_seq"), F.max("first_missing").alias("first_missing"))
    return bounds.withColumn("applied", F.col("first_missing") - F.col("start_seq"))


def resequence(events: DataFrame, start_seq: DataFrame | None = None) -> DataFrame:
    """Events of each book's gap-free run from its start, one per sequence number.

    Adds ``pos`` (``seq_num - start_seq``, dense from 0) and ``book_events`` (the
    book's applied count). Events meet their book's bounds block by block, so a busy
    book is spread over many tasks.
    """
    blocked = events.withColumn("block", block_bucket(F.col("seq_num"), SEQUENCE_BLOCK))
    before = F.lag("seq_num").over(Window.partitionBy("book", "block").orderBy("seq_num"))
    once = blocked.withColumn("before", before).filter(
        F.col("before").isNull() | (F.col("before") != F.col("seq_num")))
    # Merged where they lie: a small feed would else be broadcast to a single task.
    return once.hint("merge").join(sequence_blocks(events, start_seq), ["book", "block"]).filter(
        (F.col("seq_num") >= F.col("start_seq")) & (F.col("seq_num") < F.col("first_missing"))).select(
        *EVENT_COLUMNS, (F.col("seq_num") - F.col("start_seq")).alias("pos"),
        (F.col("first_missing") - F.col("start_seq")).alias("book_events"))


def sequence_audit(events: DataFrame) -> DataFrame:
    """Per book: rows, range, repeats, first missing number and applicable events."""
    seqs = events.select("book", "seq_num").distinct()
    stats = events.groupBy("book").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("seq_num").alias("first_seq"),
        F.max("seq_num").alias("last_seq"))
    distinct = seqs.groupBy("book").agg(F.count(F.lit(1)).alias("distinct_seqs"))
    bounds = sequence_bounds(events).select("book", "first_missing", "applied")
    out = stats.join(distinct, "book").join(bounds, "book")
    missing = F.when(F.col("first_missing") < F.col("last_seq"), F.col("first_missing"))
    return out.select("book", "rows", "first_seq", "last_seq", "distinct_seqs",
                      (F.col("rows") - F.col("distinct_seqs")).alias("repeated_rows"),
                      missing.alias("first_missing_seq"),
                      F.col("applied").cast("long").alias("applied_events"))


def order_states(applied: DataFrame, skip_unknown: bool = False) -> DataFrame:
    """Each event with its order's state before and after it.

    Orders are keyed by ``(book, side, order_id)``. ADD and UPDATE set price and
    quantity (adding the order when unknown); TRADE moves the order to the trade
    price and takes its quantity off; DELETE removes it. Adds ``prev_exists,
    prev_price, prev_qty, exists_after, price_after, qty_after``. A DELETE or
    TRADE of an unknown order fails the job unless ``skip_unknown``, in which case
    it changes nothing.
    """
    w = Window.partitionBy("book", "side", "order_id").orderBy("pos")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    trade = F.col("op") == "TRADE"
    s = applied.select(
        "*",
        F.sum(F.when(trade, F.col("qty")).otherwise(F.lit(0))).over(upto).alias("__traded"),
        F.last(F.when(~trade, F.col("op")), ignorenulls=True).over(upto).alias("__head_op"),
        F.last(F.when(~trade, F.col("qty")), ignorenulls=True).over(upto).alias("__head_qty"))
    s = s.withColumn(
        "__traded_at_head",
        F.last(F.when(~trade, F.col("__traded")), ignorenulls=True).over(upto))
    exists = F.coalesce(F.col("__head_op").isin("ADD", "UPDATE"), F.lit(False))
    s = s.select(
        *applied.columns,
        exists.alias("exists_after"),
        F.when(exists, F.col("price")).alias("price_after"),
        F.when(exists, F.col("__head_qty") - (F.col("__traded") - F.col("__traded_at_head")))
        .alias("qty_after"))
    s = s.select(
        "*",
        F.coalesce(F.lag("exists_after").over(w), F.lit(False)).alias("prev_exists"),
        F.lag("price_after").over(w).alias("prev_price"),
        F.lag("qty_after").over(w).alias("prev_qty"))
    unknown = F.col("op").isin("DELETE", "TRADE") & ~F.col("prev_exists")
    if not skip_unknown:
        message = F.concat(F.lit("unknown order in "), F.col("op"), F.lit(" of book "),
                           F.col("book"), F.lit(" at seq "), F.col("seq_num").cast("string"),
                           F.lit(" for order "), F.col("side"), F.lit(" "), F.col("order_id"))
        s = s.withColumn("__check", F.when(unknown, F.raise_error(message))) \
            .filter(F.col("__check").isNull()).drop("__check")
    return s


def level_changes(states: DataFrame) -> DataFrame:
    """Signed depth changes of each event, netted per price: ``book, seq_num, time, pos,
    side, price, book_events, delta``; events that change nothing give no row."""
    known, sets = F.col("prev_exists"), F.col("op").isin("ADD", "UPDATE")
    change = lambda price, delta: F.struct(F.col(price).alias("price"), delta.alias("delta"))
    removal, addition = change("prev_price", -F.col("prev_qty")), change("price", F.col("qty"))
    changes = (F.when(sets & known & F.col("prev_price").eqNullSafe(F.col("price")),
                      F.array(change("price", F.col("qty") - F.col("prev_qty"))))
               .when(sets & known, F.array(removal, addition))
               .when(sets, F.array(addition))
               .when(known & (F.col("op") == "DELETE"), F.array(removal))
               .when(known, F.array(change("price", -F.col("qty")))))
    return states.select("book", "seq_num", "time", "pos", "side", "book_events", F.inline(changes)) \
        .filter(F.col("delta") != 0)


def depth_history(changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Depth of each changed level right after each change: running sum per level."""
    return running_aggregate(changes, ["book", "side", "price"], ["pos"],
                             block_bucket(F.col("pos"), block),
                             {"depth": ("sum", F.col("delta"))}) \
        .withColumn("depth", F.col("depth").cast("long"))


def live_intervals(changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Spans ``[lo, hi)`` of positions where a level holds a non-zero depth.

    Each block of positions is scanned on its own. One summary row per level and block, with
    the block's total and first position, hands on the depth and ends the last span.
    """
    level = ["book", "side", "price"]
    blocked = changes.select(*level, "pos", "delta", "book_events",
                             block_bucket(F.col("pos"), block).alias("block"))
    here = Window.partitionBy(*level, "block").orderBy("pos")
    blocks = Window.partitionBy(*level).orderBy("block")
    opening = F.sum("total").over(blocks.rowsBetween(Window.unboundedPreceding, -1))
    summary = (blocked.groupBy(*level, "block").agg(F.sum("delta").alias("total"), F.min("pos").alias("first"))
               .select(*level, "block", F.coalesce(opening, F.lit(0)).alias("opening"),
                       F.lead("first").over(blocks).alias("following")))
    scanned = blocked.select("*", F.sum("delta").over(here).alias("moved"), F.lead("pos").over(here).alias("next"))
    return scanned.join(summary, [*level, "block"]).select(
        *level, (F.col("opening") + F.col("moved")).cast("long").alias("depth"), F.col("pos").alias("lo"),
        F.coalesce("next", "following", "book_events").alias("hi")).filter(F.col("depth") != 0)


def sweep_tasks(changes: DataFrame) -> int:
    """Into how many tasks ``best_quotes`` should deal these stored changes."""
    return max(changes.sparkSession.sparkContext.defaultParallelism, -(-changes.count() // CHANGES_PER_TASK))


def best_quotes(intervals: DataFrame, moments: DataFrame,
                blocks: tuple[int, ...] = DEFAULT_SWEEP, tasks: int | None = None) -> DataFrame:
    """Best bid and ask with their sizes at each of ``moments`` (``book, pos, seq_num, time``,
    where a position may come several times).

    Spans are cut at the borders of blocks of positions, and a level worse than one that
    stays live through the whole block is dropped there. The rest is cut again at smaller
    blocks, each size in ``blocks`` a divisor of the one before, and at last into single
    positions, where the best level left is the quote. Few levels are near the top, so few
    rows reach the positions; a level that stays live for long is only copied once per block.
    The rows of a largest block stay together from the first cut on. ``tasks`` of them share
    the blocks: rows multiply after they are dealt, so their size then says little about the
    memory a task needs.
    """
    buy = F.col("side") == BUY
    rows = intervals.select("book", "side", "price", "depth", "lo", "hi",
                            F.lit(None).cast("long").alias("seq_num"), F.lit(None).cast("timestamp").alias("time"))
    rows = rows.unionByName(moments.select("book", F.col("pos").alias("lo"), (F.col("pos") + 1).alias("hi"),
                                           "seq_num", "time"), allowMissingColumns=True)
    keys = ["book"]
    for level, size in enumerate(blocks):
        number = f"block_{level}"
        touched = F.sequence(F.expr(f"lo div {size}"), F.expr(f"(hi - 1) div {size}"))
        rows = rows.select("*", F.explode(touched).alias(number)).withColumns({
            "lo": F.greatest("lo", F.col(number) * size), "hi": F.least("hi", (F.col(number) + 1) * size)})
        keys.append(number)
        if level == 0:
            rows = rows.repartition(*([tasks] if tasks else []), *keys)
        through = F.when(F.col("hi") - F.col("lo") == size, F.when(buy, F.col("price")).otherwise(-F.col("price")))
        lasting = F.max(through).over(Window.partitionBy(*keys, "side"))
        rank = F.when(buy, F.col("price")).otherwise(-F.col("price"))
        rows = rows.withColumn("lasting", lasting).filter(
            F.col("lasting").isNull() | F.col("price").isNull() | (rank >= F.col("lasting"))).drop("lasting")
    at = rows.select("*", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("pos"))
    bid, ask = F.when(buy, F.col("price")), F.when(~buy, F.col("price"))
    quotes = at.groupBy("book", "block_0", "pos").agg(
        F.max("seq_num").alias("seq_num"), F.max("time").alias("time"),
        F.max(bid).alias("bid_price"), F.max_by("depth", bid).alias("bid_size"),
        F.min(ask).alias("ask_price"), F.min_by("depth", ask).alias("ask_size"))
    return quotes.filter(F.col("seq_num").isNotNull()).select(
        "book", "seq_num", "pos", "time", "bid_price", "bid_size", "ask_price", "ask_size")


def quote_changes(tops: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Two-sided quotes that differ from the book's previous two-sided quote."""
    two_sided = tops.filter(F.col("bid_price").isNotNull() & F.col("ask_price").isNotNull())
    two_sided = two_sided.withColumn(
        "quote", F.struct("bid_price", "ask_price", "bid_size", "ask_size"))
    prev = neighbor_values(two_sided, ["book"], ["pos"], block_bucket(F.col("pos"), block),
                           ["quote"])
    changed = ~F.col("prev_exists") | ~F.col("quote").eqNullSafe(F.col("prev_quote"))
    return prev.filter(changed).select("book", "time", "bid_price", "ask_price", "bid_size",
                                       "ask_size", "seq_num", "pos")


def final_depth(history: DataFrame) -> DataFrame:
    """Each level's depth after its last change, where it is not 0."""
    last = history.groupBy("book", "side", "price").agg(
        F.max(F.struct("pos", "depth", "seq_num")).alias("__last"))
    return last.select("book", "side", "price", F.col("__last.depth").alias("depth"),
                       F.col("__last.seq_num").alias("last_seq")).filter(F.col("depth") != 0)


def final_orders(states: DataFrame) -> DataFrame:
    """Each order that exists after the last applied event, with price and quantity."""
    last = states.groupBy("book", "side", "order_id").agg(
        F.max(F.struct("pos", "exists_after", "price_after", "qty_after", "seq_num"))
        .alias("__last"))
    return last.filter(F.col("__last.exists_after")).select(
        "book", "side", "order_id", F.col("__last.price_after").alias("price"),
        F.col("__last.qty_after").cast("long").alias("qty"),
        F.col("__last.seq_num").alias("last_seq"))


L1_HEADER = "time,bid_price,ask_price,bid_size,ask_size,seq_num"


def l1_lines(quotes: DataFrame, books: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """CSV text lines per book: the header as line 0, then quotes in seq order.

    Every book that ``books`` names gets its header, also one that never had a quote.
    """
    numbered = running_aggregate(quotes, ["book"], ["pos"], block_bucket(F.col("pos"), block),
                                 {"line_no": ("sum", F.lit(1))})
    body = numbered.select(
        "book", F.col("line_no").cast("long").alias("line_no"),
        F.concat_ws(",", utc_text(F.col("time")), plain_decimal(F.col("bid_price")),
                    plain_decimal(F.col("ask_price")), F.col("bid_size").cast("string"),
                    F.col("ask_size").cast("string"), F.col("seq_num").cast("string"))
        .alias("line"))
    header = books.select("book").filter(F.col("book").isNotNull()).distinct().select(
        "book", F.lit(0).cast("long").alias("line_no"), F.lit(L1_HEADER).alias("line"))
    return header.unionByName(body)


QUOTES_TABLE_SCHEMA = ("time TIMESTAMP, bid_price DOUBLE, ask_price DOUBLE, bid_size BIGINT, "
                       "ask_size BIGINT, seq_num BIGINT, book STRING")


def write_quotes(quotes: DataFrame, path: str) -> None:
    """Quotes as Parquet, one folder per book, each file in sequence order."""
    (quotes.repartitionByRange("book", "seq_num").sortWithinPartitions("book", "seq_num")
     .select("time", "bid_price", "ask_price", "bid_size", "ask_size", "seq_num", "book")
     .write.mode("overwrite").partitionBy("book").parquet(path))


def write_l1_csv(lines: DataFrame, path: str) -> None:
    """One CSV file per book (folder ``book=<name>``), header first, in seq order."""
    write_book_files(lines, path)


def read_l1_csv(spark: SparkSession, path: str) -> DataFrame:
    """The quotes of all books from files that ``write_l1_csv`` wrote."""
    quotes = spark.read.schema(QUOTES_TABLE_SCHEMA.replace("time TIMESTAMP", "time STRING")).option("header", True).csv(path)
    return quotes.select("book", parse_utc_text(F.col("time")).alias("time"), "bid_price", "ask_price", "bid_size",
                         "ask_size", "seq_num")


def read_l1_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of those files as they are: ``book, line_no, line``, with the header as line 0."""
    lines = spark.read.schema("value STRING, book STRING").text(path).select(
        "book", line_position().alias("at"), F.col("value").alias("line"))
    numbered = running_aggregate(lines, ["book"], ["at"], F.shiftright("at", INDEX_BITS),
                                 {"line_no": ("sum", F.lit(1))}, inclusive=False)
    return numbered.select("book", F.col("line_no").cast("long").alias("line_no"), "line")
