"""Rolling limits against all values of their days.  The values are made up for the test."""

import datetime as dt

import numpy as np

from cohortflow.operators.trim_limits import rolling_limits, summarize_days
from cohortflow.plans import cleaning_queries
from cohortflow.plans.common import tables

DAY = dt.date(2024, 1, 1)


def check(got, values, shares, days, slack=1e-9):
    """``values`` holds for each day and feature its values."""
    assert len(got) == len({d for d, _ in values}) * len(shares)
    for r in got:
        within = np.concatenate([v for (d, f), v in values.items() if f == r.feature and 0 <= (r.cohort_date - d).days < days])
        q = shares[r.feature]
        assert r.n == len(within) and r.trim_limit in within
        assert (within < r.trim_limit).mean() <= q + slack and (within <= r.trim_limit).mean() >= q - slack


def test_limits_of_merged_summaries(spark):
    rng, sizes = np.random.default_rng(6), {0: 60_000, 1: 5, 3: 90_000, 4: 1, 9: 40_000}
    values = {(DAY + dt.timedelta(d), f): rng.lognormal(3, 2, n).astype(int) for d, n in sizes.items() for f in ("a", "b")}
    rows = spark.createDataFrame([(d, int(a), int(b)) for d in sizes for a, b in zip(*(values[DAY + dt.timedelta(d), f] for f in "ab"))], "d int, a long, b long")
    rows = rows.selectExpr("date_add(DATE'2024-01-01', d) AS cohort_date", "a", "b").repartition(6)
    shares = {"a": 0.999, "b": 0.5}
    summaries = summarize_days(rows, ["a", "b"]).cache()
    check(rolling_limits(summaries, shares, 4).collect(), values, shares, 4)
    early = rolling_limits(summaries.where("cohort_date < '2024-01-09'"), shares, 4)
    assert early.exceptAll(rolling_limits(summaries, shares, 4)).isEmpty()  # a later day changes no earlier one


def test_limits_of_the_first_day_counts(spark, sf001):
    rows = cleaning_queries.trim_input(tables(spark, sf001)).toPandas()
    values = {(d, f): part[f].to_numpy() for d, part in rows.groupby("cohort_date") for f in cleaning_queries.TRIM_SHARES}
    check(cleaning_queries.rolling_trim_limits(spark, sf001).collect(), values, cleaning_queries.TRIM_SHARES, 29)
