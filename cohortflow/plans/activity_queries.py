"""Queries over the whole event log.  Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import activity as A
from cohortflow.plans.common import tables
from cohortflow.session import work_dir
from cohortflow.sources import ingest
from cohortflow.sources.tables import EVENT_COLUMNS, SCHEMAS


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_active_users(tables(spark, root).app_events)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_daily_active_users(tables(spark, root).app_events)


def heavy_account_report(spark: SparkSession, root: str, share_min: float = 0.01) -> DataFrame:
    return A.heavy_accounts(tables(spark, root).app_events, share_min)


def approx_top_campaign_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return A.top_campaign_titles(tables(spark, root).app_events, k)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return A.late_arrivals(tables(spark, root).app_events)


def event_log_ingest(spark: SparkSession, root: str, table_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Ingest the raw event file into a validated, de-duplicated table partitioned by
    event day, and return the table."""
    table_path = table_path or work_dir(spark, "event_table")
    quarantine_path = quarantine_path or work_dir(spark, "event_quarantine")
    raw = ingest.read_raw_events(spark, f"{root.rstrip('/')}/app_events.parquet")
    ingest.ingest_events(raw, table_path, quarantine_path)
    return spark.read.schema(SCHEMAS["app_events"]).parquet(table_path).select(*EVENT_COLUMNS)
