"""Queries without a fixed output, checked by exact round trips on the sf0.001 tables."""

from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import features
from cohortflow.plans import feature_queries
from cohortflow.session import work_dir


def test_campaign_pivot_unpivots_to_the_view_rows(spark, sf0001):
    views = {(r.user_id, r.cohort_date, r.title): r.views
             for r in feature_queries.campaign_page_views(spark, sf0001).collect()}
    pivot = feature_queries.campaign_page_pivot(spark, sf0001)
    titles = features.page_titles(pivot)
    assert sorted(titles.values()) == sorted({t for _, _, t in views})
    back = {}
    for r in pivot.collect():
        for column, t in titles.items():
            if r[column]:
                back[(r.user_id, r.cohort_date, t)] = r[column]
    assert back == views


def test_daily_feature_upsert_rerun_changes_nothing(spark, sf0001):
    table = work_dir(spark, "t_feature_upsert")
    first = sorted(tuple(r) for r in feature_queries.feature_table_daily_upsert(spark, sf0001, table_path=table)
                   .select(*KEY, "sub", "SignIn", "path1").collect())
    days = sorted({r[1] for r in first})[:3]
    feature_queries.upsert_feature_days(feature_queries.tables(spark, sf0001), table, days)
    again = sorted(tuple(r) for r in spark.read.parquet(table).select(*KEY, "sub", "SignIn", "path1").collect())
    assert again == first and len(again) == len(set((r[0], r[1]) for r in again))


def test_feature_table_matches_its_parts(spark, sf0001):
    table = feature_queries.first_day_features(spark, sf0001, out_path=work_dir(spark, "t_features"))
    demand = feature_queries.demand_counts(spark, sf0001)
    joined = table.select(*KEY, F.col("read").alias("a")).join(demand.select(*KEY, F.col("read").alias("b")), KEY)
    assert joined.count() == table.count() and joined.filter("a != b").count() == 0
