"""Queries on cohorts and labels.  Each takes ``(spark, root)``, where ``root`` holds
the tables as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import cohorts as C
from cohortflow.operators import user_days
from cohortflow.plans.common import cohort_rows, kept_rows, labels, tables
from cohortflow.session import work_dir
from cohortflow.sources import cohort_files, sinks


def daily_new_user_cohorts(spark: SparkSession, root: str, start=None, end=None,
                           out_path: str | None = None) -> DataFrame:
    """Each day's new users, written as one id list per day and read back.  A rerun
    replaces the days it covers and nothing else."""
    out_path = out_path or work_dir(spark, "cohort_lists")
    sinks.write_cohort_lists(cohort_rows(tables(spark, root), start, end), out_path)
    return sinks.read_cohort_lists(spark, out_path)


def cohort_id_file_load(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Cohort rows from the lines of the per-day id files; a per-file report of blank
    lines and repeated ids is written beside."""
    lines = tables(spark, root).cohort_id_lines
    report_path = report_path or work_dir(spark, "cohort_file_report")
    cohort_files.cohort_file_report(lines).write.mode("overwrite").parquet(report_path)
    return cohort_files.cohort_file_load(lines)


def cohort_restrict(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return C.cohort_restrict(t.app_events, cohort_rows(t))


def first_event_per_user_day(spark: SparkSession, root: str) -> DataFrame:
    order = ["event_time", "receive_time", "event", "action_type", "os", "city", "screen_name", "title"]
    return C.keep_first(tables(spark, root).app_events, ["distinct_id", "event_date"], order)


def drop_returning_users(spark: SparkSession, root: str) -> DataFrame:
    return kept_rows(tables(spark, root))


def retention_labels(spark: SparkSession, root: str, n: int = 3, out_path: str | None = None) -> DataFrame:
    """Day-N labels of every cohort row, written as a table partitioned by cohort day."""
    out_path = out_path or work_dir(spark, "labels")
    rows = labels(tables(spark, root), n)
    sinks.write_partitions(rows, out_path, "cohort_date")
    return sinks.read_written(rows, out_path, "cohort_date").select(*KEY, "y", "observed")


def retention_label_upsert(spark: SparkSession, root: str, n: int = 3, table_path: str | None = None,
                           run_days=None) -> DataFrame:
    """The daily label job: a run for day D labels cohort day D - N and merges it into
    the label table.  Here it runs for every day from the first event day + N to the
    last, in one plan, then repeats the last run to show a rerun replaces."""
    t = tables(spark, root)
    table_path = table_path or work_dir(spark, "label_table")
    if run_days is None:
        first, last = t.app_events.agg(F.min("event_date"), F.max("event_date")).first()
        run_days = [r.day for r in C.date_spine(spark, first + dt.timedelta(days=n), last).collect()] if first else []
    rows = upsert_labels(t, table_path, run_days, n)
    if run_days:
        upsert_labels(t, table_path, run_days[-1:], n)
    return sinks.read_written(rows, table_path, "cohort_date").select(*KEY, "y")


def upsert_labels(t, table_path: str, run_days, n: int = 3) -> DataFrame:
    """Label the cohort days ``D - N`` of the given run days and merge them into the
    table: each cohort day's partition is replaced whole, so reruns never duplicate and
    a stopped run is resumed by running it again.  Returns the rows merged."""
    days = [d - dt.timedelta(days=n) for d in run_days]
    cohorts = C.new_user_cohort(t.app_events.filter(F.col("event_date").isin(days)))
    targets = t.app_events.filter(F.col("event_date").isin(run_days))
    last = C.last_event_date(t.app_events)
    rows = C.retention_label(cohorts, targets, n, last).filter("observed").select(*KEY, "y")
    sinks.upsert_partitions(rows, table_path, "cohort_date")
    return rows


def daily_retention_rate(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    t = tables(spark, root)
    return C.daily_retention(kept_rows(t), labels(t, n))


def retention_curve(spark: SparkSession, root: str, max_day: int = 14) -> DataFrame:
    t = tables(spark, root)
    return C.retention_curve(cohort_rows(t), t.app_events, max_day)


def weekly_cohort_matrix(spark: SparkSession, root: str, weeks: int = 7) -> DataFrame:
    t = tables(spark, root)
    return C.weekly_cohort_matrix(kept_rows(t), t.app_events, weeks)


def overall_retention(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Share of all kept cohort rows with an observed label that are retained."""
    t = tables(spark, root)
    rows = kept_rows(t).join(labels(t, n).filter("observed"), KEY, "inner")
    return (rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("y") == 1).alias("retained"))
            .withColumn("retained_rate", F.try_divide(F.col("retained").cast("double"), F.col("n_rows"))))


def label_csv_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the labels as UTF-8 CSV with a header and read them back with a declared schema."""
    from pyspark.sql import types as T
    out_path = out_path or work_dir(spark, "labels_csv")
    sinks.write_csv(labels(tables(spark, root)), out_path)
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("cohort_date", T.DateType()),
                           T.StructField("y", T.IntegerType()), T.StructField("observed", T.BooleanType())])
    return sinks.read_csv(spark, out_path, schema)


def retention_by_first_action(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Day-N retention of kept new users with an observed label, by the first thing they
    did on the signup day after logging in: the event of their earliest non-login row
    (ties by arrival time, then event name), or 'none' when there is no such row."""
    t = tables(spark, root)
    rows = kept_rows(t).join(labels(t, n).filter("observed"), KEY, "inner")
    acts = (t.app_events.filter(F.col("event") != "firstLogin")
            .groupBy(F.col("distinct_id").alias("user_id"), F.col("event_date").alias("cohort_date"))
            .agg(F.min(F.struct("event_time", "receive_time", "event")).alias("_first")))
    joined = rows.join(acts, KEY, "left")
    out = (joined.groupBy(F.coalesce(F.col("_first.event"), F.lit("none")).alias("first_action"))
           .agg(F.count(F.lit(1)).alias("new_users"), F.count_if(F.col("y") == 1).alias("retained")))
    return out.withColumn("rate", F.col("retained") / F.col("new_users"))


def labelled_demand_counts(spark: SparkSession, root: str, n: int = 3, table: str | None = None, path: str | None = None) -> DataFrame:
    """First-day demand counts and day-N labels of every cohort row, from a table with one row for each user and day
    that is bucketed by user, so that reading it needs no shuffle."""
    path = path or work_dir(spark, "user_days")
    table = table or f"user_days_{path.rsplit('/', 1)[-1]}"
    return user_days.labelled_demand(user_days.write_user_days(tables(spark, root).app_events, table, f"{path}/table"), n)
