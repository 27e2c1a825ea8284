"""Running count of new users per day from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.streaming.source import overwrite_batch

LOGIN = "firstLogin"


def start_daily_new_users(stream: DataFrame, table_path: str, checkpoint: str, login_event: str = LOGIN):
    """Each micro-batch writes its distinct first logins ``(user, day)`` under its batch id, by day.  A
    pair may come again in a later batch; reading counts it once, so no state is kept and a login
    counts however late it arrives."""
    def write(batch: DataFrame, batch_id: int) -> None:
        logins = batch.filter(F.col("event") == login_event)
        pairs = logins.select(F.col("distinct_id").alias("user_id"), F.col("event_date").alias("cohort_date")).distinct()
        overwrite_batch(pairs, table_path, batch_id, ["cohort_date"])

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def read_daily_new_users(spark: SparkSession, table_path: str) -> DataFrame:
    return (spark.read.parquet(table_path).select("user_id", "cohort_date").distinct()
            .groupBy("cohort_date").agg(F.count(F.lit(1)).alias("new_users")))
