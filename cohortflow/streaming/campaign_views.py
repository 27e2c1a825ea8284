"""Hourly campaign page views per title from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import instant_as_ntz, ntz_as_instant
from cohortflow.operators.features import campaign_views
from cohortflow.streaming.source import overwrite_batch


def start_campaign_view_counts(stream: DataFrame, table_path: str, checkpoint: str):
    """Views per (hour of event time, title): each micro-batch writes the counts of its own rows under
    its batch id.  Counts add up, so no state is kept and no row can come too late."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (campaign_views(batch).groupBy(F.window(ntz_as_instant("event_time"), "1 hour"), "title")
                  .agg(F.count(F.lit(1)).alias("views"))
                  .select(instant_as_ntz(F.col("window.start")).alias("window_start"), "title", "views"))
        overwrite_batch(counts, table_path, batch_id)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def read_campaign_view_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The total of each (window_start, title) over all batches."""
    return (spark.read.parquet(table_path).groupBy("window_start", "title")
            .agg(F.sum("views").cast("long").alias("views")))
