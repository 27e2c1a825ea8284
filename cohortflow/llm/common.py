"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text)`` of ``docs``; a missing text counts as empty.  Other columns are left
    behind, so none can clash with an operator's own."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: what was computed survives the loss
    of an executor and is computed once however often it is read."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.saved_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what ``saved`` wrote for ``tables``, once all that was made from them is saved itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.saved_at)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def look_up(rows: DataFrame, table: DataFrame, key: str, size: str, total: int, spread: str) -> DataFrame:
    """Left join ``rows`` with ``table``, which has one row for each ``key`` and in ``size`` the
    number of rows that carry it.

    Keys with more than a thousandth of the ``total`` rows are fewer than a thousand, so they are
    broadcast and their rows stay where they are.  Only the others are shuffled, dealt by key;
    rows already answered are dealt by ``spread``, which should differ from row to row.
    """
    values = [c for c in table.columns if c != key]
    hot = F.col(size) * 1000 > total
    few = table.where(hot).select(F.col(key).alias("_hot"), F.struct(*values).alias("_known"))
    many = table.where(~hot).select(F.col(key).cast("string").alias("_cold"), F.struct(*values).alias("_found"))
    joined = rows.join(F.broadcast(few), F.col(key) == F.col("_hot"), "left")
    dealt = F.when(F.col("_known").isNull(), F.col(key).cast("string")).otherwise(
        F.concat(F.lit("-- "), F.col(spread).cast("string")))
    joined = joined.withColumn("_dealt", dealt).join(many, F.col("_dealt") == F.col("_cold"), "left")
    found = F.coalesce("_known", "_found")
    return joined.select(*rows.columns, *(found[c].alias(c) for c in values))


def may_match(rows: DataFrame, keys: list[Column], table: DataFrame, key: str, bits: int = 1 << 27) -> DataFrame:
    """``rows`` without most of those for which none of ``keys`` is a ``key`` of ``table``, to join the rest.

    One bit is kept for each hash of a key, so at most ``bits`` are broadcast (16 MB).  No row that matches is lost; with far
    more keys than bits, all rows stay."""
    size = 1 << 15  # bits that one bitmap of Spark's holds

    def spot(value):
        return F.pmod(F.xxhash64(value), F.lit(bits))

    spots = table.select(F.shiftright(spot(F.col(key)), 15).alias("_part"), (spot(F.col(key)) % size).alias("_at"))
    maps = spots.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    columns, held = rows.columns, F.lit(False)
    for i, value in enumerate(keys):
        rows = rows.join(F.broadcast(maps.select(F.col("_part").alias(f"_part{i}"), F.col("_bits").alias(f"_bits{i}"))),
                         F.shiftright(spot(value), 15) == F.col(f"_part{i}"), "left")
        at = (spot(value) % size).cast("int")
        byte = F.conv(F.hex(F.substring(f"_bits{i}", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
        held = held | F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return rows.where(held).select(*columns)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it, also in lambdas."""
    return F.transform(F.array(value), use)[0]


def running_totals(sizes: Column, together: int = 256) -> Column:
    """For each element of an array of integers the sum of those before it.  Arrays can only grow by
    being copied, so sums are made for a few elements at a time."""
    def before(values):
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, start, lambda s, v: F.struct((s.at + v).alias("at"), F.concat(s.all, F.array(s.at)).alias("all")), lambda s: s.all)

    def total(values):
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    parts = once(sizes, lambda s: F.transform(F.sequence(F.lit(0), F.greatest(F.size(s) - 1, F.lit(0)), F.lit(together)), lambda i: F.slice(s, i + 1, together)))
    return once(parts, lambda p: F.flatten(F.zip_with(p, before(F.transform(p, total)), lambda part, at: F.transform(before(part), lambda n: n + at))))


def blocks(batch: pa.RecordBatch, most: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut ``batch`` into slices with about ``most`` bytes of ``text`` each, to bound a task's
    memory; each slice comes with its texts."""
    size = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
    block = np.cumsum(size) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(size)] if len(size) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = batch.slice(a, b - a)
        yield part, part.column("text").to_pylist()
