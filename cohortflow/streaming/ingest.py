"""Continuous event ingest: validation, quarantine and exact-repeat removal over the
stream, written to a table partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.session import spread
from cohortflow.sources.ingest import validate
from cohortflow.sources.tables import EVENT_COLUMNS, SCHEMAS
from cohortflow.streaming.source import overwrite_batch

STORED = T.StructType([*SCHEMAS["app_events"].fields, T.StructField("received", T.DateType()), T.StructField("batch", T.IntegerType())])


def start_event_ingest(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str):
    """Start the two sink queries.  Each micro-batch writes, under its batch id, its valid rows that no earlier one
    wrote.  Exact repeats share their receive time, so only what was received on the same days is read again: the
    table itself serves as state, and no row can come too late."""
    events = stream.select(*EVENT_COLUMNS)
    stream.sparkSession.createDataFrame([], STORED).write.mode("append").parquet(table_path)  # there to be read by the first batch

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("received", F.coalesce(F.to_date("receive_time"), "event_date"))
        n, days = batch.agg(F.count(F.lit(1)), F.collect_set("received")).first()
        stored = batch.sparkSession.read.schema(STORED).parquet(table_path)
        earlier = stored.where(F.col("received").isin(days) & (F.col("batch") < batch_id)).drop("batch")
        rows = validate(batch)[0].withColumn("known", F.lit(False)).unionByName(earlier.withColumn("known", F.lit(True)))
        dealt = spread(rows, n + earlier.count(), "distinct_id", "event_time")
        new = dealt.groupBy(*EVENT_COLUMNS, "received").agg(F.max("known").alias("known")).where(~F.col("known"))
        overwrite_batch(new.drop("known"), table_path, batch_id, ["event_date", "received"])

    q1 = events.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/valid").start()
    q2 = (validate(events)[1].writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/quarantine").start(quarantine_path))
    return q1, q2


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the ingest table."""
    return spark.read.schema(STORED).parquet(table_path).select(*EVENT_COLUMNS)
