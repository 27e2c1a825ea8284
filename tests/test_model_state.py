"""Fitted state that is stored: pipelines, title numbers and summaries of rows for k-means."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortflow.ml.bundle import score
from cohortflow.operators import page_vectors as V
from cohortflow.operators import segments as G

DAY = dt.date(2018, 3, 1)
ROW = "user_id string, cohort_date date, os string, reads int, y int"


def test_title_numbers_stay_when_titles_are_added(spark):
    cohort = spark.createDataFrame([("a", DAY), ("b", DAY), ("none", DAY)], "user_id string, cohort_date date")
    schema = "user_id string, cohort_date date, title string, views long"
    first = [("a", DAY, f"t{i:05d}", i + 1) for i in range(0, 3000, 2)] + [("b", DAY, "t00002", 7)]
    second = [("a", DAY, "t00001", 2), ("a", DAY, "t00000", 9), ("b", DAY, "A title, with 'signs'", 1)]
    path = tempfile.mkdtemp()
    early = spark.createDataFrame(first, schema)
    vocabulary = V.update_vocabulary(early, path)
    assert [tuple(r) for r in vocabulary.orderBy("page").collect()] == [(f"t{i:05d}", i // 2) for i in range(0, 3000, 2)]
    vectors = V.page_vectors(cohort, early, vocabulary).cache()
    assert {r.user_id: (r.pages, r.views) for r in vectors.filter("user_id <> 'a'").collect()} == {"b": ([1], [7]), "none": ([], [])}
    late = spark.createDataFrame(second, schema)
    grown = V.update_vocabulary(late, path)
    assert grown.count() == 1502 and {r.page for r in grown.collect()} == set(range(1502))
    for table, views in ((vectors, first), (V.page_vectors(cohort, late, grown), second)):
        assert sorted(map(tuple, V.title_views(table, grown).collect())) == sorted(views)
    assert V.update_vocabulary(early.limit(0), path).count() == 1502
    model_rows = {r.user_id: r.features for r in V.with_model_vector(V.page_vectors(cohort, late, grown), 1501).collect()}
    assert all(v.size == 1501 for v in model_rows.values()) and model_rows["none"].numNonzeros() == 0
    assert model_rows["a"][0] == 9 and model_rows["a"].numNonzeros() + model_rows["b"].numNonzeros() == 2


def test_kmeans_on_a_summary_comes_near_the_full_fit(spark):
    rnd = np.random.default_rng(5)
    centres = rnd.uniform(-1, 1, size=(5, 3))
    points = np.vstack([rnd.normal(c, 0.15, size=(6000, 3)) for c in centres] + [rnd.normal(9, 0.1, size=(20, 3))])  # a small far group
    df = spark.createDataFrame(points.tolist(), "a double, b double, c double").cache()
    summary, exact = G.weighted_vectors(df, ["a", "b", "c"], most=2000)
    n, weight = summary.agg(F.count("*"), F.sum("w")).first()
    assert not exact and 1600 < n < 2400 and weight == pytest.approx(len(points), rel=0.1)
    for k in (3, 6):
        full, _ = G.fit_kmeans(df, ["a", "b", "c"], k, restarts=6)
        cost, found = G.fit_kmeans(df, ["a", "b", "c"], k, restarts=6, most=2000)
        assert cost <= 1.05 * full and cost == pytest.approx(G.inertia(df, ["a", "b", "c"], found))
    few = G.weighted_vectors(df.select(*[F.round(c).alias(c) for c in "abc"]), ["a", "b", "c"], most=2000)
    assert few[1] and few[0].agg(F.sum("w")).first()[0] == len(points)
