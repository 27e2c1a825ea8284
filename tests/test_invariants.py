"""Invariants of the feature rows on the sf0.01 tables: one row per key, the same rows
whatever the input partitioning, and no feature changed by later events."""

import datetime as dt

from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import cleaning as K
from cohortflow.plans.common import feature_rows, tables
from cohortflow.plans.feature_queries import full_feature_rows


class Cut:
    """The tables of a folder with app_events reshaped by ``fn``."""

    def __init__(self, t, fn):
        self._t, self._fn = t, fn

    def __getattr__(self, name):
        df = getattr(self._t, name)
        return self._fn(df) if name == "app_events" else df


def rows(df):
    return sorted(tuple(r) for r in K.fill_defaults(df).collect())


def test_feature_rows_unique_per_key(spark, sf001):
    df = full_feature_rows(tables(spark, sf001))
    assert df.count() == df.select(*KEY).distinct().count()


def test_same_rows_after_repartition(spark, sf001):
    t = tables(spark, sf001)
    shuffled = Cut(t, lambda e: e.repartition(13, F.rand(7)))
    assert rows(feature_rows(t)) == rows(feature_rows(shuffled))


def test_later_events_change_no_feature(spark, sf001):
    t = tables(spark, sf001)
    cut_day = dt.date(2024, 5, 25)
    early = Cut(t, lambda e: e.filter(F.col("event_date") <= F.lit(cut_day)))
    full = full_feature_rows(t).filter(F.col("cohort_date") <= F.lit(cut_day))
    cut = full_feature_rows(early)
    assert cut.count() > 0
    assert rows(full) == rows(cut)
