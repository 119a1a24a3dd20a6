"""Reading the corpus tables and carrying their rows through an operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# The characters between words: space, tab, line feed, vertical tab, form feed,
# carriage return. bytes.split() splits at the same six.
WORD_GAPS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def carried(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (every input column), ``doc`` and ``text`` (null becomes empty).

    Operators work on these three names, so further input columns may have any name.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).cast("long").alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def with_text(frame: DataFrame, text: str) -> DataFrame:
    """Documents from a carried frame, with column ``text`` as their new text."""
    return frame.select("row.doc_id", F.col(text).alias("text"), "row.lang", "row.source",
                        F.length(text).cast("long").alias("n_chars"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
