"""Shared stages of the query plans, built from one data folder.

Each stage is a lazy DataFrame; composing them lets Catalyst prune columns, push
filters to the scans and reuse identical exchanges within a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import cohorts as C
from cohortflow.operators import features as FT
from cohortflow.operators import paths as P
from cohortflow.sources.tables import Tables

COUNT_COLUMNS = ["SignIn", "sub", "unsub", "purchase", "share", "favorite", "read"]
DEMAND = list(FT.DEMAND_COUNTS)
FEATURE_COLUMNS = ["os", "city", "gender", "status", "fromchannel", *DEMAND, "completed_info", "SignIn",
                   "default_buyer", "today_read"]


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def cohort_rows(t: Tables, start=None, end=None) -> DataFrame:
    return C.new_user_cohort(t.app_events, start, end)


def kept_rows(t: Tables, start=None, end=None) -> DataFrame:
    return C.drop_returning_users(cohort_rows(t, start, end), t.app_users)


def labels(t: Tables, n: int = 3, cohorts: DataFrame | None = None, max_date=None) -> DataFrame:
    cohorts = cohort_rows(t) if cohorts is None else cohorts
    return C.retention_label(cohorts, t.app_events, n, max_date)


def feature_rows(t: Tables, kept: DataFrame | None = None) -> DataFrame:
    """Kept cohort rows with the first-day features, nulls not yet filled.  The event log is read
    once for the cohort and once for all that is taken from it."""
    kept = kept_rows(t) if kept is None else kept
    act = FT.first_day_activity(t.app_events).select(*KEY, "os", "city", *DEMAND)
    prof = FT.account_rows(t.app_users).select(*KEY, "gender", FT.decode_status("status").alias("status"),
                                               F.col("from_channel").alias("fromchannel"))
    rows = kept.select(*KEY).join(act, KEY, "left").join(prof, KEY, "left")
    rows = FT.default_channel_overlap(FT.member_center_features(rows, t.points_logs, t.checkin_logs), t.user_logs)
    return rows.fillna(0, subset=DEMAND).select(*KEY, *FEATURE_COLUMNS)


def tokens(t: Tables, cohorts: DataFrame | None = None) -> DataFrame:
    cohorts = cohort_rows(t) if cohorts is None else cohorts
    return P.action_tokens(t.app_events, cohorts)
