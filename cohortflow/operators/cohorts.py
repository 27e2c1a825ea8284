"""Daily signup cohorts, day-N retention labels and the cohort reports built on them.

A cohort row is a distinct ``(user_id, cohort_date)``: a user with a first-login event
on that day.  Users sign up more than once, so everything is keyed on both columns.
All joins are equi-joins on unique keys; activity is reduced to distinct
``(user, day)`` pairs before any join, which collapses a hot account map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import KEY


def date_spine(spark, start, end) -> DataFrame:
    """Every day of the inclusive range ``[start, end]`` as column ``day``; none if it ends before it starts."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return spark.range(1).select(F.explode(days).alias("day")).filter(F.col("day").between(start, end))


def new_user_cohort(events: DataFrame, start=None, end=None,
                    login_event: str = "firstLogin") -> DataFrame:
    """Distinct ``(user_id, cohort_date)`` with a ``login_event`` row that day.

    ``start`` and ``end`` are inclusive dates; they reach the scan as partition and
    row-group filters on ``event_date``.
    """
    rows = events.filter(F.col("event") == F.lit(login_event))
    if start is not None:
        rows = rows.filter(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("event_date") <= F.lit(end).cast("date"))
    return rows.select(F.col("distinct_id").alias("user_id"),
                       F.col("event_date").alias("cohort_date")).distinct()


def cohort_restrict(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Event rows of cohort members on their own cohort day, repeats kept."""
    keys = cohorts.select(F.col("user_id").alias("distinct_id"),
                          F.col("cohort_date").alias("event_date"))
    return events.join(keys, ["distinct_id", "event_date"], "left_semi")


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (nulls first), then by the
    remaining columns.  A ``min`` over a struct is an aggregate, so it is combined
    map-side and a hot key never lands whole in one task."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def active_days(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, day)`` with any event."""
    return events.select(F.col("distinct_id").alias("user_id"),
                         F.col("event_date").alias("day")).distinct()


def last_event_date(events: DataFrame) -> dt.date | None:
    """Largest ``event_date``: one scalar from a scan of that column."""
    return events.agg(F.max("event_date")).first()[0]


def retention_label(cohorts: DataFrame, events: DataFrame, n: int = 3,
                    max_date: dt.date | None = None) -> DataFrame:
    """``y = 1`` when the user has any event exactly ``n`` days after the cohort day.

    ``observed`` is false when day ``n`` lies after the last event date; ``y`` is then
    0 but unknown.  Activity is shifted back by ``n`` days so that the label is an
    equi-join on ``KEY``.
    """
    if max_date is None:
        max_date = last_event_date(events)
    shifted = (active_days(events)
               .select("user_id", F.date_sub("day", n).alias("cohort_date"))
               .withColumn("_hit", F.lit(1)))
    labelled = cohorts.select(*KEY).join(shifted, KEY, "left")
    observed = (F.date_add("cohort_date", n) <= F.lit(max_date)) if max_date else F.lit(False)
    return labelled.select(*KEY, F.when(F.col("_hit").isNotNull(), 1).otherwise(0).cast("int")
                           .alias("y"), observed.alias("observed"))


def drop_returning_users(cohorts: DataFrame, users: DataFrame) -> DataFrame:
    """Keep cohort rows whose account was created on the cohort day."""
    accounts = users.select("user_id", F.to_date("created_at").alias("cohort_date"))
    return cohorts.join(accounts, KEY, "left_semi")


def attach_label(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join labels on ``KEY``; labels are unique per key, so rows never multiply."""
    return features.join(labels.select(*KEY, "y", "observed"), KEY, "left")


def retention_by(rows: DataFrame, group: str, label: str = "y") -> DataFrame:
    """New users, retained users and rate per value of ``group``."""
    return (rows.groupBy(group)
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.count_if(F.col(label) == 1).alias("retained"))
            .withColumn("rate", F.col("retained") / F.col("new_users")))


def daily_retention(kept: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cohort day: new users, retained, observed and the retention rate."""
    rows = kept.join(labels, KEY, "inner")
    return (rows.groupBy("cohort_date")
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.count_if(F.col("y") == 1).alias("retained"),
                 F.bool_and("observed").alias("observed"))
            .withColumn("rate", F.when(F.col("observed"),
                                       F.col("retained") / F.col("new_users"))))


def retention_curve(cohorts: DataFrame, events: DataFrame, max_day: int = 14,
                    max_date: dt.date | None = None) -> DataFrame:
    """Share of each day's cohort active exactly k days later, k = 1..max_day.

    Each cohort row is expanded to its ``max_day`` target days and equi-joined to
    distinct active days, so no user's cohorts are paired with all their activity.
    """
    if max_date is None:
        max_date = last_event_date(events)
    targets = (cohorts.select(*KEY, F.explode(F.sequence(F.lit(1), F.lit(max_day))).alias("day_n"))
               .withColumn("day", F.date_add("cohort_date", F.col("day_n")))
               .filter(F.col("day") <= F.lit(max_date)))
    hits = active_days(events).withColumn("_hit", F.lit(1))
    joined = targets.join(hits, ["user_id", "day"], "left")
    return (joined.groupBy("cohort_date", "day_n")
            .agg(F.count(F.lit(1)).alias("cohort_users"),
                 F.count("_hit").alias("retained"))
            .withColumn("day_n", F.col("day_n").cast("int"))
            .withColumn("rate", F.col("retained") / F.col("cohort_users")))


def weekly_cohort_matrix(kept: DataFrame, events: DataFrame, weeks: int = 7,
                         max_date: dt.date | None = None) -> DataFrame:
    """For each signup week (Monday start), the share of its users active in each of
    the following ``weeks`` weeks (week 0 is the signup week)."""
    if max_date is None:
        max_date = last_event_date(events)
    members = kept.select("user_id", F.date_trunc("week", "cohort_date").cast("date")
                          .alias("cohort_week")).distinct()
    targets = (members.select("user_id", "cohort_week",
                              F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week_n"))
               .withColumn("week", F.date_add("cohort_week", F.col("week_n") * 7))
               .filter(F.col("week") <= F.lit(max_date)))
    week_active = (events.select(F.col("distinct_id").alias("user_id"),
                                 F.date_trunc("week", "event_date").cast("date").alias("week"))
                   .distinct().withColumn("_hit", F.lit(1)))
    joined = targets.join(week_active, ["user_id", "week"], "left")
    return (joined.groupBy("cohort_week", "week_n")
            .agg(F.count(F.lit(1)).alias("cohort_users"), F.count("_hit").alias("active"))
            .withColumn("week_n", F.col("week_n").cast("int"))
            .withColumn("rate", F.col("active") / F.col("cohort_users")))
