"""Cleaning and imputation queries.  Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import cleaning as K
from cohortflow.operators import features as FT
from cohortflow.operators import impute as I
from cohortflow.operators import paths as P
from cohortflow.operators.trim_limits import rolling_limits, summarize_days
from cohortflow.plans.common import (COUNT_COLUMNS, DEMAND, cohort_rows, feature_rows, kept_rows,
                                     tables, tokens)
from cohortflow.session import materialize, work_dir
from cohortflow.sources import sinks
from cohortflow.sources.kpi_sheet import kpi_sheet_clean as _kpi_clean

TRIM_STEPS = [("SignIn", 0.999), ("unsub", 0.999), ("sub", 0.999), ("purchase", 0.999), ("share", 0.999),
              ("favorite", 0.999), ("read", 0.99)]
TRIM_SHARES = dict(TRIM_STEPS)
PATH_COLUMNS = list(P.PATHS)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return K.fill_defaults(feature_rows(tables(spark, root)))


def replace_sentinels(spark: SparkSession, root: str) -> DataFrame:
    rows = feature_rows(tables(spark, root)).select(*KEY, "default_buyer", "gender", "fromchannel")
    return K.replace_sentinels(rows)


def mode_impute(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    overlap = materialize(FT.default_channel_overlap(cohort_rows(t), t.user_logs))
    return K.mode_impute(overlap, "default_buyer")


def trim_input(t) -> DataFrame:
    """Kept cohort rows with SignIn and the six demand counts."""
    kept = kept_rows(t)
    member = FT.member_center_features(kept, t.points_logs, t.checkin_logs).select(*KEY, "SignIn")
    demand = FT.demand_counts(kept, t.app_events)
    return member.join(demand, KEY, "inner").select(*KEY, *[s for s, _ in TRIM_STEPS])


def percentile_trim(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(trim_input(tables(spark, root)))
    return K.percentile_trim(rows, TRIM_STEPS, exact=True)[0]


def approx_percentile_trim(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(trim_input(tables(spark, root)))
    return K.percentile_trim(rows, TRIM_STEPS, exact=False)[0]


def rolling_trim_limits(spark: SparkSession, root: str, days: int = 29, summary_path: str | None = None) -> DataFrame:
    """The outlier limits of the first-day counts for each day, over the 29 days that end there.  Each day's summary is
    stored, and a rerun replaces it; the limits come from the summaries alone."""
    summary_path = summary_path or work_dir(spark, "trim_summaries")
    summaries = summarize_days(trim_input(tables(spark, root)), list(TRIM_SHARES))
    sinks.write_partitions(summaries, summary_path, "cohort_date")
    return rolling_limits(sinks.read_written(summaries, summary_path, "cohort_date"), TRIM_SHARES, days)


def threshold_filter(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return K.threshold_filter(FT.demand_counts(cohort_rows(t), t.app_events))


def exclude_test_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    ext = FT.external_features(cohort_rows(t), t.app_users, t.coin_group_links, t.invite_logs)
    return K.exclude_test_traffic(ext)


def device_with_channel(t) -> DataFrame:
    """device_location joined to the acquisition channel, per cohort row."""
    cohorts = cohort_rows(t)
    dev = FT.device_location(cohorts, t.app_events)
    channel = FT.account_rows(t.app_users).select(*KEY, F.col("from_channel").alias("fromchannel"))
    return dev.join(channel, KEY, "left").select(*KEY, "os", "fromchannel")


def infer_os(spark: SparkSession, root: str) -> DataFrame:
    return K.infer_os(device_with_channel(tables(spark, root)))


def channel_groups(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_groups(K.infer_os(device_with_channel(tables(spark, root))))


def channel_allowlist(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_allowlist(device_with_channel(tables(spark, root)))


def city_tier(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return K.city_tier(FT.device_location(cohort_rows(t), t.app_events)).select(*KEY, "city")


def read_rate(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    overlap = K.replace_sentinels(FT.default_channel_overlap(cohort_rows(t), t.user_logs))
    return K.read_rate(overlap)


def knn_input(t) -> DataFrame:
    kept = kept_rows(t)
    prof = FT.profile_attributes(kept, t.app_users).select(*KEY, "gender")
    member = FT.member_center_features(kept, t.points_logs, t.checkin_logs).select(*KEY, "SignIn")
    demand = FT.demand_counts(kept, t.app_events)
    return prof.join(member, KEY, "inner").join(demand, KEY, "inner")


def knn_impute(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(knn_input(tables(spark, root)))
    return I.knn_impute(rows, COUNT_COLUMNS, "gender", k=5).select(*KEY, "gender")


def random_category_fill(spark: SparkSession, root: str, seed: int = 2) -> DataFrame:
    t = tables(spark, root)
    prof = FT.profile_attributes(kept_rows(t), t.app_users)
    return K.random_category_fill(prof, seed).select(*KEY, "status")


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    cohorts = cohort_rows(t)
    counts = P.path_counts(cohorts, tokens(t, cohorts)).fillna(0, subset=PATH_COLUMNS)
    return K.constant_columns(counts, PATH_COLUMNS)


def clean_quick(spark: SparkSession, root: str) -> DataFrame:
    out = K.clean_quick(feature_rows(tables(spark, root)))
    return out.select(*KEY, "os", "city", "gender", "status", "fromchannel", *DEMAND, "completed_info", "SignIn",
                      "read_rate")


def kpi_sheet_clean(spark: SparkSession, root: str) -> DataFrame:
    return _kpi_clean(tables(spark, root).kpi_sheet)
