import os
from pathlib import Path

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from reelbook.operators import book
from reelbook.plans import experiments
from reelbook.sources import files, tables


def _write_landed(spark, base, root):
    """Write the landed-lines table back out as the daily text files it came from."""
    rows = tables.spin_lines(spark, base).orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines))
    return by_file


def test_landed_files_round_trip(spark, sf0001, scratch_dir):
    by_file = _write_landed(spark, sf0001, scratch_dir)
    days = sorted(n.split("_")[1][:8] for n in by_file)
    paths = files.landed_paths(spark, f"{scratch_dir}/EventData", "Events", "jsn", days[0], days[-1])
    assert len(paths) == len(by_file)
    got = files.read_landed_lines(spark, paths)
    # The line reader drops a byte-order mark at the start of a file.
    by_file = {n: [lines[0].lstrip("\ufeff")] + lines[1:] for n, lines in by_file.items()}
    assert_same_rows(spark_rows(got.select("file_name", "line")),
                     [(n, line) for n, lines in by_file.items() for line in lines])
    ordered = {}
    for r in got.orderBy("file_name", "line_no").collect():
        ordered.setdefault(r.file_name, []).append(r.line)
    assert ordered == by_file
    assert files.landed_paths(spark, f"{scratch_dir}/EventData", "Events", "jsn",
                              days[0], days[0]) == paths[:1]


def test_spin_csv_round_trip(spark, sf0001, scratch_dir):
    spins = tables.spin_history(spark, sf0001)
    spins.orderBy("line_no").drop("line_no").coalesce(1).write.option("header", False) \
        .csv(f"{scratch_dir}/spins")
    back = files.read_spin_csv(spark, f"{scratch_dir}/spins")
    assert_same_rows(spark_rows(back.drop("line_no")), spark_rows(spins.drop("line_no")))
    order = [r.id for r in back.orderBy("line_no").collect()]
    assert order == [r.id for r in spins.orderBy("line_no").collect()]


def test_experiment_csv_round_trip(spark, sf0001, scratch_dir):
    frame = tables.ab_players(spark, sf0001)
    frame.toDF("PlayerId", "Group", "Spins", "MeanWager", "PreferredGame", "Spend") \
        .write.option("header", True).csv(f"{scratch_dir}/ab")
    for infer in (False, True):
        back = files.read_experiment_csv(spark, f"{scratch_dir}/ab", infer)
        assert back.columns == list(experiments.FRAME_COLUMNS)
        assert_same_rows(spark_rows(experiments.group_totals(back)),
                         spark_rows(experiments.group_totals(frame)))


def test_l3_csv_round_trip(spark, sf0001, scratch_dir):
    raw = tables.l3_events(spark, sf0001)
    files.write_l3_csv(raw, f"{scratch_dir}/l3")
    names = [r.book for r in raw.select("book").distinct().collect()]
    back = None
    for name in names:
        part = files.read_l3_csv(spark, f"{scratch_dir}/l3/book={name}", name)
        back = part if back is None else back.unionByName(part)
    assert_same_rows(spark_rows(book.normalize(back)), spark_rows(book.normalize(raw)))


def test_spin_export_is_one_file_in_line_order(spark, scratch_dir):
    """Spins made up for the test, in no order; some amounts are unknown."""
    n = F.col("line_no")
    spins = spark.range(5000).select(F.pmod(F.col("id") * 1999, F.lit(5000)).alias("line_no")).select(
        n, (n % 7).alias("id"), F.timestamp_seconds(n).cast("timestamp_ntz").alias("event_time"),
        F.when(n % 3 > 0, n).alias("play_bet"), F.when(n % 5 > 0, n).cast("decimal(20,5)").alias("play_win"))
    files.write_spin_csv(spins.repartition(6), f"{scratch_dir}/new")
    (spins.repartition(1).sortWithinPartitions("line_no").drop("line_no").write.csv(f"{scratch_dir}/plain"))
    new, plain = [[p.read_text() for p in Path(scratch_dir, name).glob("part-*")] for name in ("new", "plain")]
    assert len(new) == 1 and new == plain


def test_book_files_are_sorted_in_pieces(spark, scratch_dir):
    lines = spark.range(3000).selectExpr("IF(id % 3 = 0, 'A', 'B') AS book", "2999 - id AS line_no",
                                         "concat('line ', 2999 - id) AS line")
    # The task that writes a file sorts a few pieces, not every line.
    assert files.text_pieces(lines).count() == 24
    files.write_book_files(lines, f"{scratch_dir}/out")
    for book, left in (("A", {2}), ("B", {0, 1})):
        written, = Path(scratch_dir).glob(f"out/book={book}/part-*")
        assert written.read_text() == "".join(f"line {n}\n" for n in range(3000) if n % 3 in left)
