"""Raw event ingest: validate, quarantine, drop exact repeats and write a table
partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import spread
from cohortflow.sources import sinks
from cohortflow.sources.tables import EVENT_COLUMNS, SCHEMAS

ID_PATTERN = r"^[0-9a-f]{24}\z"


def invalid_reason(df: DataFrame):
    """The first rule a row breaks, or null for a valid row."""
    return (F.when(F.col("distinct_id").isNull() | ~F.col("distinct_id").rlike(ID_PATTERN), "bad_distinct_id")
            .when(F.col("event").isNull() | (F.col("event") == ""), "missing_event")
            .when(F.col("event_time").isNull(), "missing_event_time")
            .when(F.col("event_date").isNull() | (F.col("event_date") != F.to_date("event_time")),
                  "event_date_mismatch"))


def validate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``)."""
    tagged = df.withColumn("reason", invalid_reason(df))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(SCHEMAS["app_events"]).format(fmt).load(path)


def ingest_events(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid, de-duplicated rows partitioned by ``event_date`` (each day in the
    input replaces that day) and invalid rows with their reason to the quarantine,
    partitioned and replaced in the same way; rows without a day have a partition of their own.  Rows are dealt out
    before exact repeats collapse: few rows repeat, so that a table of those seen in each input file would save nothing."""
    valid, bad = validate(raw.select(*EVENT_COLUMNS))
    sinks.write_partitions(spread(valid, raw.count(), *EVENT_COLUMNS).distinct(), table_path, "event_date")
    sinks.write_partitions(bad, quarantine_path, "event_date")
