"""The operators as steps of one cleaning pipeline over documents.

Each step takes documents and returns those it keeps with the columns of documents. Texts
that a step changes get their new length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm import line_runs, near_duplicates, packing, quality_model, repeated_passages
from reelbook.llm.corpus import DOCUMENT_COLUMNS, table, tokenizer_file, with_text


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.3."""
    model = quality_model.train(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return (quality_model.score_documents(docs.select(*DOCUMENT_COLUMNS), model)
            .filter(F.col("score") >= quality_model.KEEP_SCORE).select("row.*"))


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines an earlier one has; those left without text go."""
    found = line_runs.dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    return with_text(found.filter((F.col("n_dropped") == 0) | (F.trim("kept") != "")), "kept")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word shingles, similarity from 0.8."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    kept = (near_duplicates.near_duplicates(docs).filter("kept")
            .select(F.col("doc_id").alias("doc"), F.col("version").alias("of")).distinct())
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("doc")) & (version == F.col("of")))
            .drop("doc", "of").dropDuplicates(["doc_id", "text"]))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages found elsewhere; those left without text go."""
    found = repeated_passages.drop_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    changed = found.withColumn("kept", F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept")))
    return with_text(changed.filter((F.col("n_removed") == 0) | (F.col("kept") != "")), "kept")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
