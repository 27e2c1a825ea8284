"""Token ids as Parquet list columns.

Each document is one row ``(doc_id, n_tokens, ids)``, in ascending ``doc_id`` order within and
across files.  Ids are dictionary-encoded, so one takes about as many bits as the vocabulary
needs; row groups and pages are kept small enough for the page index to serve single
documents.  Reading lengths or a range of documents touches only those columns and pages.

Missing texts are empty and hold only the end id.  Rows with the same ``doc_id`` all stay, next
to each other; rows without one come first.  An empty table gives files without rows.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import blocks, read, texts
from cohortflow.llm.tokens import encoder, vocabulary
from cohortflow.session import work_dir

SCHEMA = "doc_id long, n_tokens long, ids array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(docs: DataFrame, path: str, vocabulary_text: str, spaces: str, end: int = 0) -> None:
    """Encode every text of ``docs``, append ``end`` to each and write the files at ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text)

    def encode(batches):
        words = encoder(shared.value, spaces)
        for batch in batches:
            for part, values in blocks(batch):
                ids, bounds = words.encode(values, end)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(bounds[1:] - bounds[:-1]),
                     pa.ListArray.from_arrays(pa.array(bounds.astype("int32")), pa.array(ids))],
                    ["doc_id", "n_tokens", "ids"])

    rows = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The documents from ``first`` to ``last``, both included; other pages are skipped."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def with_starts(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before a row, to rows that carry ``file``, ``place`` (in the
    file) and ``n_tokens``.  Only one total for each file, from ``lengths``, is summed across files.  Files follow
    each other by the number in their name, which may have any number of digits."""
    files = lengths.groupBy("file").agg(F.sum("n_tokens").alias("_all"))
    order = Window.orderBy(F.regexp_extract("file", r"^part-(\d+)", 1).cast("long"), "file")
    files = files.select(F.col("file").alias("_file"), (F.sum("_all").over(order) - F.col("_all")).alias("_before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return (rows.withColumn("_inside", inside).join(files, F.col("file") == F.col("_file"))
            .withColumn("start", F.col("_before") + F.col("_inside")).drop("_file", "_before", "_inside"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: ``doc_id, start, n_tokens, ids_crc32``."""

    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat, bounds = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "file", "place")), pa.array(bounds[1:] - bounds[:-1], pa.int64()),
                 pa.array(crc, pa.int64())], ["doc_id", "file", "place", "n_tokens", "ids_crc32"])

    file = F.col("_metadata.file_name").alias("file")
    lengths = read_tokens(spark, path).select("n_tokens", file)  # leaves the ids unread
    rows = read_tokens(spark, path).select("doc_id", "ids", file, F.col("_metadata.row_index").alias("place"))
    rows = rows.mapInArrow(digest, "doc_id long, file string, place long, n_tokens long, ids_crc32 long")
    return with_starts(rows, lengths).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and report each document from what they hold."""
    path = f"{work_dir(spark, 'token_files')}/tokens"
    write_token_files(read(spark, root, "documents"), path, vocabulary("byte_bpe_50k.json", tokenizer_dir), "leading")
    return token_digests(spark, path)
