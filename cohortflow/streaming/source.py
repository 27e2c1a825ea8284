"""The event stream: files landing in a folder, read with the declared schema."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import ntz_as_instant
from cohortflow.sources.tables import SCHEMAS

# How far files may land out of order, by the server's receive time.
LANDING_DELAY = "1 day"


def event_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Event files under ``path`` (a folder or glob) as a stream, oldest file first."""
    return (spark.readStream.schema(SCHEMAS["app_events"]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))


def with_arrival_watermark(df: DataFrame, delay: str = LANDING_DELAY) -> DataFrame:
    """Add ``_arrived``, the receive time as a timestamp, with a watermark.  Only the server's clock can
    carry one: a device clock may be years ahead and would make all later rows count as late."""
    return df.withColumn("_arrived", ntz_as_instant("receive_time")).withWatermark("_arrived", delay)


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each task's state reserves megabytes of disk
}


@contextmanager
def keyed_state(spark: SparkSession):
    """Streams started inside keep their state on disk, as ``transformWithState`` needs it.  A started stream
    keeps the settings that it began with, so the session gets its own back."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    try:
        for k, v in STATE_SETTINGS.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_to_end(*queries) -> None:
    """Process everything available, then stop (batch-like runs and tests)."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's output under ``batch=<id>``; a replay of the batch replaces it."""
    out = df.withColumn("batch", F.lit(int(batch_id)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), "batch").parquet(path))
