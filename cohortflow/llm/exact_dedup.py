"""Exact deduplication that a large group of copies cannot slow down.

Copies are combined in three steps: within each task, then by digest and salt, then by digest.
Every step groups by the full text as well, so texts with the same digest are never mixed up,
and a text reaches the last step at most once for each salt.  The rows themselves then look up
their group by digest; large groups are looked up without a shuffle.

A missing text counts as empty, and all empty texts are copies.  Repeated rows are copies too; rows
that also share the largest ``doc_id`` all stay.  A row without a ``doc_id`` stays only if no copy
has one.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import look_up, read, saved, texts

# What the job returns, as a DuckDB statement over the documents table.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each document: ``doc_id, keep_id, group_size, kept, digest``.  Of equal texts the
    one with the largest ``doc_id`` stays."""
    rows = texts(docs).withColumn("digest", digest(F.col("text")))
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    winners = salted.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = winners.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = saved(winners.select("digest", "keep_id", "group_size"), "exact_groups")
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]

    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    alone, mixed = rows.select("doc_id", "digest"), None
    if not shared.isEmpty():  # different texts with one digest: these rows are told apart by text
        same = Window.partitionBy("digest", "text")
        mixed = rows.join(shared, "digest", "left_semi").select(
            "doc_id", "digest", F.max("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size"))
        alone, groups = alone.join(shared, "digest", "left_anti"), groups.join(shared, "digest", "left_anti")
    found = look_up(alone, groups, "digest", "group_size", total, "doc_id")
    found = found.unionByName(mixed) if mixed else found
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group the exact copies of the whole documents table."""
    return exact_groups(read(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")
