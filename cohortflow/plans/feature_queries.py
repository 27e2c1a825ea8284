"""First-day feature queries.  Each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import features as FT
from cohortflow.operators import page_vectors as V
from cohortflow.operators import paths as P
from cohortflow.plans.common import cohort_rows, feature_rows, kept_rows, tables, tokens
from cohortflow.session import materialize, work_dir
from cohortflow.sources import sinks


def device_location(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.device_location(cohort_rows(t), t.app_events)


def profile_attributes(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.profile_attributes(kept_rows(t), t.app_users)


def member_center_features(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.member_center_features(cohort_rows(t), t.points_logs, t.checkin_logs)


def external_features(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.external_features(cohort_rows(t), t.app_users, t.coin_group_links, t.invite_logs)


def default_channel_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.default_channel_overlap(cohort_rows(t), t.user_logs)


def demand_counts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.demand_counts(cohort_rows(t), t.app_events)


def first_order_flag(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.first_order_flag(cohort_rows(t), t.shop_orders)


def group_order_rows(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.group_order_rows(cohort_rows(t), t.group_orders)


def group_purchase_flags(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.group_purchase_flags(cohort_rows(t), t.group_orders)


def campaign_page_views(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return FT.campaign_page_views(cohort_rows(t), t.app_events)


def campaign_page_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Campaign views as one zero-filled column per title, for every cohort row."""
    t = tables(spark, root)
    cohorts = cohort_rows(t)
    return FT.campaign_page_pivot(cohorts, FT.campaign_page_views(cohorts, t.app_events))


def campaign_page_vectors(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Campaign views of every cohort row as one sparse vector, for any number of titles.  The numbers of the titles are
    kept in ``vocabulary_path``: a later run adds new titles behind those it finds there."""
    t = tables(spark, root)
    cohorts = cohort_rows(t)
    views = materialize(FT.campaign_page_views(cohorts, t.app_events))
    path = vocabulary_path or work_dir(spark, "campaign_titles")
    return V.page_vectors(cohorts, views, V.update_vocabulary(views, path))


def action_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tokens(tables(spark, root))


def action_sequence(spark: SparkSession, root: str) -> DataFrame:
    return P.action_sequence(tokens(tables(spark, root)))


def path_counts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    cohorts = cohort_rows(t)
    return P.path_counts(cohorts, tokens(t, cohorts))


def first_day_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    cohorts = cohort_rows(t)
    tok = tokens(t, cohorts)
    return P.first_day_funnel(cohorts, tok, P.path_counts(cohorts, tok))


def full_feature_rows(t, kept: DataFrame | None = None) -> DataFrame:
    """The wide first-day row: feature rows plus weekend, coin, invitation and paths.  The cohort is
    written first, since three parts of the plan start from it."""
    kept = materialize(kept_rows(t) if kept is None else kept)
    rows = feature_rows(t, kept)
    ext = FT.external_features(rows.drop("fromchannel"), t.app_users, t.coin_group_links, t.invite_logs)
    paths = P.path_counts(kept, P.action_tokens(t.app_events, kept))
    return ext.select(*rows.columns, "weekend", "coin", "lucky_money").join(paths, KEY, "left")


def first_day_features(spark: SparkSession, root: str, start=None, end=None,
                       out_path: str | None = None) -> DataFrame:
    """The feature extraction job: one wide row per kept cohort row over the range,
    written as the training feature table partitioned by cohort day."""
    t = tables(spark, root)
    out_path = out_path or work_dir(spark, "feature_table")
    rows = full_feature_rows(t, kept_rows(t, start, end))
    sinks.write_partitions(rows, out_path, "cohort_date")
    return sinks.read_written(rows, out_path, "cohort_date")


def extra_first_day_features(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The second extraction pass, written beside the main features."""
    t = tables(spark, root)
    out_path = out_path or work_dir(spark, "extra_feature_table")
    extra = FT.extra_first_day_features(kept_rows(t), t.shop_orders, t.group_orders, t.app_events)
    sinks.write_partitions(extra, out_path, "cohort_date")
    return sinks.read_written(extra, out_path, "cohort_date")


def feature_table_daily_upsert(spark: SparkSession, root: str, days=None,
                               table_path: str | None = None) -> DataFrame:
    """The daily incremental feature job.  Each cohort day is one partition of the
    feature table, replaced whole when the day is recomputed; the run below computes
    every day in one plan, then reruns the last day, which leaves the table unchanged."""
    t = tables(spark, root)
    table_path = table_path or work_dir(spark, "feature_upsert")
    if days is None:
        days = [r[0] for r in cohort_rows(t).select("cohort_date").distinct().orderBy("cohort_date").collect()]
    rows = upsert_feature_days(t, table_path, days)
    if days:
        upsert_feature_days(t, table_path, days[-1:])
    return sinks.read_written(rows, table_path, "cohort_date")


def upsert_feature_days(t, table_path: str, days) -> DataFrame:
    """Replace the given days of the feature table; returns their rows."""
    rows = full_feature_rows(t, kept_rows(t).filter(F.col("cohort_date").isin(list(days))))
    sinks.upsert_partitions(rows, table_path, "cohort_date")
    return rows


