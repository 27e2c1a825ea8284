"""Growth queries.  Each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import growth as W
from cohortflow.plans.common import cohort_rows, kept_rows, labels, tables
from cohortflow.session import work_dir
from cohortflow.sources import cohort_files, sinks


def new_user_revenue_curve(spark: SparkSession, root: str, max_day: int = 14) -> DataFrame:
    """What each day's new users have spent by each day after signup."""
    t = tables(spark, root)
    return W.revenue_curve(kept_rows(t), t.app_events, t.shop_orders, max_day)


def weekly_growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Each week's active users: new, stayed and came back, and those lost."""
    t = tables(spark, root)
    return W.weekly_growth(kept_rows(t), t.app_events)


def referral_tree_report(spark: SparkSession, root: str) -> DataFrame:
    """Original inviters with all they brought in, the rewards, and day-3 retention."""
    t = tables(spark, root)
    known = kept_rows(t).join(labels(t, 3).filter("observed"), KEY)
    return W.referral_report(t.invite_logs, known.select("user_id", "y"))


def cohort_file_reconciliation(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Per day, how the id files and the event log agree on its new users.  Ids that only one of them
    has are written to ``out_path``, with their day and ``missing`` (from the file) or ``unexpected``."""
    t = tables(spark, root)
    in_file = cohort_files.cohort_file_load(t.cohort_id_lines).select(*KEY, F.lit(True).alias("filed"), F.lit(False).alias("logged"))
    in_log = cohort_rows(t).select(*KEY, F.lit(False).alias("filed"), F.lit(True).alias("logged"))
    ids = in_file.unionByName(in_log).groupBy(*KEY).agg(F.bool_or("filed").alias("filed"), F.bool_or("logged").alias("logged"))
    apart = ids.filter("filed <> logged").select(*KEY, F.when(F.col("logged"), "missing").otherwise("unexpected").alias("difference"))
    sinks.write_partitions(apart, out_path or work_dir(spark, "cohort_differences"), "cohort_date")

    per_day = ids.groupBy("cohort_date").agg(
        F.count_if("filed").alias("file_ids"), F.count_if("logged").alias("log_ids"),
        F.count_if(F.expr("logged AND NOT filed")).alias("missing"), F.count_if(F.expr("filed AND NOT logged")).alias("unexpected"))
    files = cohort_files.parse_id_lines(t.cohort_id_lines).select("cohort_date", F.lit(True).alias("has_file")).distinct()
    out = per_day.join(files, "cohort_date", "full").fillna(0, subset=["file_ids", "log_ids", "missing", "unexpected"])
    return out.select("cohort_date", F.coalesce("has_file", F.lit(False)).alias("has_file"), "file_ids", "log_ids", "missing", "unexpected",
                      F.try_divide((F.col("log_ids") - F.col("missing")).cast("double"), F.col("log_ids")).alias("coverage"))
