"""Readers for the raw file formats the jobs start from.

* landed daily files ``{dir}/{prefix}_{YYYYMMDD}.{ext}`` (one JSON object per
  line) are found for a date range with one glob through the Hadoop file
  system and read in one pass as ``file_name, line_no, line`` rows, the shape
  the loads take;
* the headerless spin CSV export, the experiment CSV with a header, and the L3
  CSV whose fields bind by position are read with explicit schemas, so no pass
  over the data is spent on inference and types never drift between files.

``line_no`` orders lines within their file: it combines the start offset of the
file split with the row's index inside its Spark partition. It is ascending in
file order but not dense, which is all the loads need (tie-breaks, lineage).
It assumes splits below 2^39 bytes of offset and fewer than 2^24 lines per
partition, which ``spark.sql.files.maxPartitionBytes`` keeps true.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SPIN_CSV_SCHEMA = "id BIGINT, event_time TIMESTAMP_NTZ, play_bet BIGINT, play_win DECIMAL(20,5)"
EXPERIMENT_CSV_SCHEMA = ("PlayerId BIGINT, `Group` STRING, Spins BIGINT, MeanWager DOUBLE, "
                         "PreferredGame STRING, Spend DOUBLE")
# Field order of the L3 CSV; it has a header line that is skipped, not trusted.
L3_CSV_SCHEMA = (
    "seq_num BIGINT, add_order_id STRING, add_side STRING, add_price DOUBLE, add_qty BIGINT, "
    "update_order_id STRING, update_side STRING, update_price DOUBLE, update_qty BIGINT, "
    "delete_order_id STRING, delete_side STRING, trade_order_id STRING, trade_side STRING, "
    "trade_price DOUBLE, trade_qty BIGINT, time STRING")

INDEX_BITS = 24


def line_position():
    """A number that rises along the lines of a file; its upper bits tell the file's splits apart."""
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (F.input_file_block_start() * F.lit(1 << INDEX_BITS) + index).cast("long")


def landed_paths(spark: SparkSession, directory: str, prefix: str, ext: str,
                 start: str, end: str) -> list[str]:
    """Paths of the landed files dated ``start``..``end`` (``YYYYMMDD``, inclusive).

    One glob lists the folder; days without a file are logged and skipped. The
    list holds at most one path per day of the range.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{directory.rstrip('/')}/{prefix}_*.{ext}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.globStatus(pattern) or []:
        name = status.getPath().getName()
        day = name[len(prefix) + 1:len(prefix) + 9]
        if day.isdigit() and start <= day <= end:
            found[day] = status.getPath().toString()
    first = dt.datetime.strptime(start, "%Y%m%d").date()
    last = dt.datetime.strptime(end, "%Y%m%d").date()
    paths = []
    for i in range((last - first).days + 1):
        day = (first + dt.timedelta(days=i)).strftime("%Y%m%d")
        if day in found:
            paths.append(found[day])
        else:
            log.warning("no %s file for %s in %s", prefix, day, directory)
    return paths


def read_landed_lines(spark: SparkSession, paths: list[str], name_parts: int = 2) -> DataFrame:
    """``file_name, line_no, line`` for every line of the given text files.

    ``file_name`` keeps the last ``name_parts`` parts of the path, for example
    ``EventData/Events_20221121.jsn``. Nothing is parsed here, so a malformed
    line reaches validation instead of failing the read.
    """
    if not paths:
        return spark.createDataFrame([], "file_name STRING, line_no BIGINT, line STRING")
    raw = spark.read.option("lineSep", "\n").text(paths)
    tail = "/".join(["[^/]+"] * name_parts)
    name = F.regexp_extract(F.col("_metadata.file_path"), f"({tail})$", 1)
    return raw.select(name.alias("file_name"), line_position().alias("line_no"),
                      F.regexp_replace("value", "\r$", "").alias("line"))


def read_spin_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headerless spin export: ``line_no, id, event_time, play_bet, play_win``."""
    df = spark.read.schema(SPIN_CSV_SCHEMA).option("header", False).csv(path)
    return df.select(line_position().alias("line_no"), "*")


# Lines of a single file that are ordered as one piece of text.
LINES_PER_PIECE = 256


def write_spin_csv(spins: DataFrame, path: str) -> None:
    """The headerless spin export: one file with the spins in ``line_no`` order.

    A single file is written by one task. It gets the lines in pieces that other tasks have
    put in order, and merges these from disk once they outgrow ``spark.python.worker.memory``.
    """
    names = [f.split(" ")[0] for f in SPIN_CSV_SCHEMA.split(", ")]
    lines = spins.select(F.expr(f"line_no div {LINES_PER_PIECE}").alias("piece"), F.struct(
        "line_no", F.to_csv(F.struct(*names)).alias("line")).alias("at"))
    pieces = lines.groupBy("piece").agg(F.array_join(F.sort_array(F.collect_list("at")).getField("line"), "\n").alias("text"))
    ordered = pieces.rdd.map(tuple).repartitionAndSortWithinPartitions(1).values().map(lambda text: (text,))
    spins.sparkSession.createDataFrame(ordered, "value STRING").write.mode("overwrite").text(path)


def read_experiment_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """The experiment frame with a header, in the jobs' column names.

    With ``infer`` the types are inferred from the data (an extra pass);
    otherwise the known layout is applied.
    """
    reader = spark.read.option("header", True)
    reader = reader.option("inferSchema", True) if infer else reader.schema(EXPERIMENT_CSV_SCHEMA)
    df = reader.csv(path)
    names = ["player_id", "group_name", "spins", "mean_wager", "preferred_game", "spend"]
    return df.toDF(*names)


def read_l3_csv(spark: SparkSession, path: str, book: str) -> DataFrame:
    """An L3 CSV (header skipped, fields bound by position) for one book.

    Empty fields read as null; the normalisation treats null and empty text
    alike.
    """
    df = (spark.read.schema(L3_CSV_SCHEMA).option("header", True)
          .option("enforceSchema", True).csv(path))
    return df.select(F.lit(book).alias("book"), "*")


def read_l3_folder(spark: SparkSession, path: str) -> DataFrame:
    """The L3 CSVs of several books, each below a folder ``book=<name>``."""
    df = (spark.read.schema(f"{L3_CSV_SCHEMA}, book STRING").option("header", True)
          .option("enforceSchema", True).csv(path))
    return df.select("book", *[c for c in df.columns if c != "book"])


def text_pieces(lines: DataFrame) -> DataFrame:
    """``book, line_no, line`` as pieces ``book, piece, text`` of lines that follow each other."""
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "line"))).getField("line")
    return lines.groupBy("book", F.expr(f"line_no div {LINES_PER_PIECE}").alias("piece")).agg(
        F.array_join(ordered, "\n").alias("text"))


def write_book_files(lines: DataFrame, path: str) -> None:
    """One text file per book (folder ``book=<name>``) with its lines in ``line_no`` order.

    A book's file is written by one task, as one file must be; every book is written in
    parallel. That task only sorts pieces of text that other tasks have put in order.
    """
    (text_pieces(lines).repartition("book").sortWithinPartitions("book", "piece")
     .select("book", "text").write.mode("overwrite").partitionBy("book").text(path))


def write_l3_csv(events: DataFrame, path: str) -> None:
    """One L3 CSV per book folder, header first."""
    names = [f.split(" ")[0] for f in L3_CSV_SCHEMA.split(", ")]
    lines = events.select("book", F.coalesce("seq_num", F.lit(0)).cast("long").alias("line_no"),
                          F.to_csv(F.struct(*names)).alias("line"))
    header = events.select("book").distinct().select(
        "book", F.lit(-(1 << 63)).cast("long").alias("line_no"), F.lit(",".join(names)).alias("line"))
    write_book_files(header.unionByName(lines), path)
