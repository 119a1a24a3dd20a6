"""Quality rules: word statistics, then how much a text reads like the trusted part of the corpus.

Two multinomials over hashed words are counted over all documents: one of the whole corpus
and one of its trusted part, the documents without repetition, repeated lines or more than
stray symbols. A document's score is the mean, over its words, of the log of their ratio;
below the threshold it is dropped. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.corpus import WORD_GAPS, carried, table

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
GRAM_BUCKETS = 1 << 16  # also bounds the rows of the broadcast table of ratios
LEAST_RATIO = -0.4


def _joined(hashes: str, step: int) -> Column:
    """Hash of each item with the one ``step`` places later."""
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + step, n),
                      lambda a, b: F.xxhash64(a, b))


def _neighbours(items: str, pair) -> Column:
    n = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, n), F.slice(items, 2, n), pair)


def _words() -> Column:
    """The text's words; white space becomes spaces first, as a plain split is fast."""
    text = F.col("text")
    for gap in WORD_GAPS[1:]:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_hashes(docs: DataFrame) -> DataFrame:
    """Per row: doc, text, h1 (hashes of its words), n_symbols and n_dup_lines. Null text has no words."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WORD_GAPS)) != "")
    return (carried(docs).select(
        "doc", "text", F.transform(_words(), lambda w: F.xxhash64(w)).alias("h1"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"), lines.alias("lines"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .drop("lines"))


def word_rules(hashed: DataFrame) -> DataFrame:
    """The rows of ``word_hashes`` with n_words, word_chars and n_repeat_words.

    Repeated windows are found by sorting a text's window hashes, and only in texts where
    two are equal.
    """
    gaps = sum((F.length("text") - F.length(F.replace("text", F.lit(gap), F.lit("")))
                for gap in WORD_GAPS), F.lit(0))
    out = (hashed.withColumn("word_chars", (F.length("text") - gaps).cast("long")).drop("text")
           .withColumn("h2", _joined("h1", 1)).withColumn("h4", _joined("h2", 2)).drop("h2")
           .withColumn("h8", _joined("h4", 4)).drop("h4"))
    repeated = F.size("h8") > F.size(F.array_distinct("h8"))
    placed = F.array_sort(F.transform("h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.flatten(_neighbours("placed", lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    steps = _neighbours("starts", lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
    covered = F.aggregate(steps, F.lit(WINDOW_WORDS), lambda total, x: total + x)
    return (out.withColumn("placed", F.when(repeated, placed)).drop("h8")
            .withColumn("starts", F.array_sort(F.array_distinct(twins))).drop("placed")
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")
            .withColumn("n_words", F.size("h1").cast("long")))


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def trusted() -> Column:
    """Texts of some length, without repeated lines, few symbols and many different words."""
    n = F.size("h1")
    return ((n >= 20) & (F.col("n_dup_lines") == 0) & (20 * F.col("n_symbols") <= n)
            & (4 * F.size(F.array_distinct("h1")) >= n))


def gram_ratios(hashed: DataFrame) -> DataFrame:
    """One row with the array of log-likelihood ratios, trusted over raw, of all buckets."""
    counts = (hashed.select(trusted().cast("long").alias("target"), "h1")
              .select("target", F.explode("h1").alias("gram"))
              .groupBy(F.pmod("gram", F.lit(GRAM_BUCKETS)).alias("bucket"))
              .agg(F.sum("target").alias("target"), F.count("*").alias("raw")))
    every = hashed.sparkSession.range(GRAM_BUCKETS).select(
        F.col("id").alias("bucket"), F.lit(0).alias("target"), F.lit(0).alias("raw"))
    table_of = (counts.union(every).groupBy("bucket")
                .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
                .agg(F.array_sort(F.collect_list(F.struct("bucket", "target", "raw"))).alias("all"),
                     F.sum("target").alias("t"), F.sum("raw").alias("r")))
    share = lambda n, total: F.log((n + 1) / (F.col(total) + GRAM_BUCKETS))
    return table_of.select(F.transform("all", lambda x: share(x["target"], "t") - share(x["raw"], "r")))


def judge_documents(docs: DataFrame, least: float = LEAST_RATIO) -> DataFrame:
    """Per row: doc_id, word statistics, base_failed, kept and ratio.

    ``kept`` is false where the base rules fail, else whether the mean ratio reaches
    ``least``. Repeated rows are judged alike; a text without words fails.
    """
    hashed = word_hashes(docs)
    total = F.aggregate("h1", F.lit(0.0), lambda so_far, h: so_far + F.get(
        "ratios", F.pmod(h, F.lit(GRAM_BUCKETS)).cast("int")))
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (word_rules(hashed).withColumn("ratios", gram_ratios(hashed).scalar())
            .select(F.col("doc").alias("doc_id"), *statistics, base_failed().alias("base_failed"),
                    (total / F.greatest("n_words", F.lit(1))).alias("ratio"))
            .select("doc_id", *statistics, "base_failed",
                    (~F.col("base_failed") & (F.col("ratio") >= least)).alias("kept"), "ratio"))


def query_judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_documents(table(spark, tables_dir, "documents").select("doc_id", "text"))
