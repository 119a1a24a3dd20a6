"""Raw documents to packed training sequences, in five stages.

Every stage works on what the one before it kept. Its result is written as Parquet to the
session's shared folder and read again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbook.llm import stages
from reelbook.llm.corpus import table
from reelbook.session import materialize

STAGES = [
    ("quality classifier", stages.keep_quality),
    ("line dedup", stages.drop_known_lines),
    ("near-duplicates", stages.keep_one_of_near_duplicates),
    ("repeated passages", stages.drop_repeated_passages),
    ("best-fit packing", stages.pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
