"""One stored row for each user and day of the event log, bucketed by user.

The log is reduced before anything is shuffled, so an account with a large share of all events is one row a day
like any other.  All rows of a user lie in one bucket: labels, first-day counts and whatever else is asked of single
users follow from one scan, without a shuffle or a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.features import DEMAND_COUNTS, first_day_activity
from cohortflow.session import enough_partitions

LOGIN = "firstLogin"


def write_user_days(events: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write ``user_id, cohort_date, os, city``, the demand counts and the number of first ``logins`` as ``table`` of the
    session's catalog, with its files at ``path``; returns the table."""
    spark = events.sparkSession
    buckets = buckets or enough_partitions(spark, events.count())
    days = first_day_activity(events, {**DEMAND_COUNTS, "logins": (LOGIN, None)})
    (days.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id", "cohort_date")
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def labelled_demand(days: DataFrame, n: int = 3) -> DataFrame:
    """The demand counts of each cohort row with its day-``n`` label.  Every stored day counts as itself and as activity
    for the cohort ``n`` days before; both meet in one group, which lies in one bucket."""
    last = days.agg(F.max("cohort_date")).first()[0]
    counts = ["logins", *DEMAND_COUNTS]
    own = F.struct("cohort_date", *counts, F.lit(0).alias("y"))
    later = F.struct(F.date_sub("cohort_date", n).alias("cohort_date"), *(F.lit(0).cast("long").alias(c) for c in counts), F.lit(1).alias("y"))
    rows = days.select("user_id", F.inline(F.array(own, later))).groupBy("user_id", "cohort_date").agg(*(F.max(c).alias(c) for c in [*counts, "y"]))
    return rows.where("logins > 0").select("user_id", "cohort_date", *DEMAND_COUNTS, "y", (F.date_add("cohort_date", n) <= F.lit(last).cast("date")).alias("observed"))
