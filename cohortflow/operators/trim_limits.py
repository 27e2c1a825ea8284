"""Outlier limits over any range of days, from one small stored summary for each day.

A summary says how many rows hold each value of each feature.  Features are counts of what a user did in a day, so
few values occur however many users there are, and summaries add up exactly: no feature row is read again once its day is
stored, and the limits do not depend on how the days were computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarize_days(rows: DataFrame, features: list[str]) -> DataFrame:
    """``feature, value, n, cohort_date``: the number of rows with each value, missing ones as 0."""
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("long"), F.lit(0)).alias("value")) for f in features))
    return rows.select("cohort_date", F.inline(values)).groupBy("feature", "value", "cohort_date").agg(F.count("*").alias("n")).select(
        "feature", "value", "n", "cohort_date")


def rolling_limits(summaries: DataFrame, shares: dict[str, float], days: int = 29) -> DataFrame:
    """``cohort_date, feature, n, trim_limit`` for each stored day: the smallest value that at least the feature's share of
    the ``n`` rows does not exceed, over the ``days`` that end there."""
    stored = summaries.select(F.col("cohort_date").alias("end")).distinct()
    counted = summaries.select("feature", "value", "n", F.explode(F.sequence("cohort_date", F.date_add("cohort_date", days - 1))).alias("end"))
    counted = counted.join(stored, "end").groupBy("end", "feature", "value").agg(F.sum("n").alias("n"))
    window = Window.partitionBy("end", "feature")
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("feature"))
    reached = counted.select("end", "feature", "value", F.sum("n").over(window).alias("all"), F.sum("n").over(window.orderBy("value")).alias("below"))
    reached = reached.where(F.col("below") >= share * F.col("all"))
    return reached.groupBy(F.col("end").alias("cohort_date"), "feature").agg(F.first("all").alias("n"), F.min("value").alias("trim_limit"))
