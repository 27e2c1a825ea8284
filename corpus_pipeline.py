"""Turn raw documents into packed training sequences.

Each stage takes all documents that the one before kept, and its result is written before the next
begins, so a stage is never computed twice and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.common import read, saved
from cohortflow.llm.decontamination import drop_contaminated
from cohortflow.llm.line_templates import drop_recurring_lines
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.quality import drop_low_quality
from cohortflow.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_low_quality(docs, read(spark, root, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_recurring_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_contaminated(docs, read(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
