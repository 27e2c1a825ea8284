"""See what each quality filter removes, in every order the filters could run in.

The documents are read as a stream, a few files at a time until all are read.  Four filters look at a text
alone.  The fifth drops a text if a document with a smaller id has the same one, wherever that is, so its
verdict on a document may change when more files arrive.  State is therefore kept for each text: its smallest
id so far, and how the documents with that id count.  When a smaller id arrives, they are taken back from the
counters and counted again as copies.  The counters hold, for each part of the corpus, how many documents fail each
set of filters; all orders of the filters follow from them.

Copies are counted together before they are shuffled, so a text that makes up much of the corpus reaches its
state as a few rows.  A missing text is empty, and documents without a part form one named by the empty string.  Rows
that repeat a ``doc_id`` are not copies of each other; documents without one are copies of none.  An empty table
gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cohortflow.llm.common import blocks, read
from cohortflow.session import work_dir
from cohortflow.streaming.source import keyed_state, overwrite_batch

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
KIND = "part string, fails int, good boolean, toxic boolean"

# What the job returns, as a DuckDB statement over the tables documents and labels.
FILTER_AUDIT_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), failed AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, [
           len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
           100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), regexp_matches(text, '[#$%&*|]'),
           coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)] AS fails
  FROM words LEFT JOIN labels USING (doc_id)
), kinds AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM failed GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
  SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM orders
), seen AS (
  SELECT *, fails[ascii(filter_order[step]) - 64] AS hit,
         len(list_filter(range(1, step), lambda i: fails[ascii(filter_order[i]) - 64])) > 0 AS gone,
         len(list_filter(fails, lambda x: x)) AS failures
  FROM kinds, steps
)
SELECT part, filter_order, step::INTEGER AS step,
       sum(n * (NOT gone AND NOT hit)::INT)::BIGINT AS kept, sum(n * (NOT gone AND hit)::INT)::BIGINT AS removed,
       sum(n * (gone AND hit)::INT)::BIGINT AS redundant, sum(n * (hit AND failures = 1)::INT)::BIGINT AS unique_fails,
       sum(good * (NOT gone AND hit)::INT)::BIGINT AS good_lost, sum(toxic * (NOT gone AND hit)::INT)::BIGINT AS toxic_lost,
       sum(CASE WHEN hit THEN n * 120 // failures ELSE 0 END)::BIGINT AS shapley
FROM seen GROUP BY ALL
"""


def text_failures(text: str) -> int:
    """Which of the first four filters ``text`` fails, as bits: under 200 words, under half of them distinct,
    over 3 % capital letters, or a sign that prose has no use for."""
    data = text.encode("utf-8", "replace")
    words = data.split()  # at ASCII white space only
    return ((len(words) < 200) + 2 * (2 * len(set(words)) < len(words)) + 4 * (100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text))
            + 8 * (len(data.translate(None, SIGNS)) < len(data)))


def _judge(batches):
    """Replace each text by its digest and the filters it fails."""
    for batch in batches:
        for part, values in blocks(batch):
            digests = pa.array([sha256(t.encode("utf-8", "replace")).digest() for t in values], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("part"), digests, pa.array(map(text_failures, values), pa.int32())],
                                             ["doc_id", "part", "text", "fails"])


def _count_copies(batches):
    """Count rows that are alike but for their id, and those among them with the smallest id."""
    for batch in batches:
        alike = ["text", "part", "fails", "good", "toxic"]
        rows = pa.Table.from_batches([batch]).group_by([*alike, "doc_id"]).aggregate([([], "count_all")])
        rows = rows.sort_by("doc_id").group_by(alike, use_threads=False).aggregate([("doc_id", "first"), ("count_all", "first"), ("count_all", "sum")])
        rows = rows.rename_columns([*alike, "least", "n_least", "n"])
        yield from rows.combine_chunks().to_batches()


class CopiesOfText(StatefulProcessor):
    """How the counters change when more documents with one text arrive."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", f"doc_id long, counted array<struct<{KIND}, n long>>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.first.get()
        least, counted = (known[0], Counter({tuple(c)[:4]: c[4] for c in known[1]})) if known else (None, Counter())
        changes = Counter()
        for row in rows:
            kind = (row.part, row.fails, row.good, row.toxic)
            copies = row.n
            if least is None or row.least <= least:
                if least is not None and row.least < least:
                    for (part, fails, good, toxic), n in counted.items():
                        changes[part, fails, good, toxic] -= n
                        changes[part, fails | COPY, good, toxic] += n
                    counted = Counter()
                least = row.least
                counted[kind] += row.n_least
                changes[kind] += row.n_least
                copies -= row.n_least
            changes[row.part, row.fails | COPY, row.good, row.toxic] += copies
        self.first.update((least, [(*kind, n) for kind, n in counted.items()]))
        for (part, fails, good, toxic), n in changes.items():
            if n:
                yield Row(part=part, fails=fails, good=good, toxic=toxic, n=n)

    def close(self) -> None:
        pass


def start_failure_counts(docs: DataFrame, labels: DataFrame, counts_path: str, checkpoint: str, part: str = "lang"):
    """Count the documents of the stream ``docs`` by the filters they fail until all its files are read.  Each
    micro-batch writes by how much the counters change."""
    marks = labels.groupBy(labels["doc_id"].alias("_labelled")).agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs[part], F.lit("")).alias("part"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    rows = rows.mapInArrow(_judge, "doc_id long, part string, text binary, fails int").join(marks, F.col("doc_id") == F.col("_labelled"), "left")
    rows = rows.select(
        F.when(F.col("doc_id").isNull(), F.concat("text", F.lit(b"no id"))).otherwise(F.col("text")).alias("text"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        "part", "fails", F.coalesce("_good", F.lit(False)).alias("good"), F.coalesce("_toxic", F.lit(False)).alias("toxic"))
    rows = rows.mapInArrow(_count_copies, f"text binary, {KIND}, least long, n_least long, n long")
    changes = rows.groupBy("text").transformWithState(CopiesOfText(), f"{KIND}, n long", "Append", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch.groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n")), counts_path, batch_id)

    with keyed_state(docs.sparkSession):
        return changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def filter_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, from ``part, fails, good, toxic, n``.  The table has at
    most 128 rows for each part, and each is counted at all steps."""
    n = F.col("n")
    kinds = counts.groupBy("part", "fails").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"),
                                                F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"))
    steps = [(("".join(order)), i + 1, 1 << FILTERS.index(f), sum(1 << FILTERS.index(e) for e in order[:i]))
             for order in permutations(FILTERS) for i, f in enumerate(order)]
    steps = F.from_json(F.lit(str([list(s) for s in steps]).replace("'", '"')), "array<array<string>>")
    at = kinds.select("*", F.explode(steps).alias("at")).select(
        "*", F.col("at")[0].alias("filter_order"), F.col("at")[1].cast("int").alias("step"), F.col("at")[2].cast("int").alias("bit"), F.col("at")[3].cast("int").alias("earlier"))
    hit, gone = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("earlier")) != 0
    total = lambda when, what="n": F.sum(F.when(when, F.col(what)).otherwise(0)).cast("long")
    share = (F.col("n") * 120 / F.bit_count("fails")).cast("long")  # of 120 orders, those in which this filter meets the document first
    return at.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~hit).alias("kept"), total(~gone & hit).alias("removed"), total(gone & hit).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"), total(~gone & hit, "good").alias("good_lost"),
        total(~gone & hit, "toxic").alias("toxic_lost"), F.sum(F.when(hit, share).otherwise(0)).cast("long").alias("shapley"))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, part: str = "lang", batch_files: int = 1000) -> DataFrame:
    """``filter_orders`` for the documents in the Parquet files at ``path``, read ``batch_files`` at a time."""
    work = work_dir(spark, "filter_audit")
    folder, name = path.rstrip("/").rsplit("/", 1)
    files = f"{folder}/{{{name}}}"  # a pattern may also match a single file, which a stream can't read by its path
    docs = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", batch_files).parquet(files)
    start_failure_counts(docs, labels, f"{work}/counts", f"{work}/checkpoint", part).awaitTermination()
    counts = spark.read.schema(f"{KIND}, n long, batch int").parquet(f"{work}/counts")
    return filter_orders(counts)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit the filters on the whole documents table, by language."""
    return audit_filters(spark, f"{root.rstrip('/')}/documents.parquet", read(spark, root, "labels"))
