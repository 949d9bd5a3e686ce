"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept, written as Parquet:

* documents that fail the quality rules go;
* of equal texts one stays;
* of near-duplicate texts one stays;
* passages that still repeat are cut out of their texts;
* what is left is packed into sequences of up to 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.llm.exact_dedup import drop_exact_duplicates
from bourse.llm.packing import pack_documents
from bourse.llm.passages import clean_passages
from bourse.llm.quality import keep_good
from bourse.llm.queries import read_documents
from bourse.llm.simhash import drop_near_duplicates
from bourse.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return clean_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
