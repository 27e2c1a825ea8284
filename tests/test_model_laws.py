"""Laws of the model and segment queries on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.operators import metrics as X
from cohortflow.operators import segments as G
from cohortflow.plans import model_queries as Q
from cohortflow.plans.common import COUNT_COLUMNS, tables


def majority_scores(spark, root, df):
    train = Q.train_test_split(spark, root).filter("split = 'train'")
    major = train.groupBy("y").count().orderBy(F.desc("count"), "y").first()[0]
    return X.model_scores(df.withColumn("prediction", F.lit(major))).first()


@pytest.mark.parametrize("name", ["gbt_classifier", "churn_forest_training", "churn_logistic_training"])
def test_models_beat_the_majority_class(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001).cache()
    got, base = X.model_scores(df).first(), majority_scores(spark, sf001, df)
    assert df.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0
    if name == "gbt_classifier":
        assert got.accuracy >= base.accuracy
    else:
        assert got.weighted_f1 >= base.weighted_f1


def test_bundle_roundtrip_is_exact(spark, sf001):
    df = Q.model_bundle_roundtrip(spark, sf001)
    assert df.count() > 0
    diff = (F.col("prediction_before") != F.col("prediction_after")) | \
        (F.abs(F.col("probability_before") - F.col("probability_after")) > 1e-12 * F.abs("probability_before"))
    assert df.filter(diff).count() == 0


def test_split_share(spark, sf001):
    rows = Q.train_test_split(spark, sf001)
    assert abs(rows.filter("split = 'test'").count() / rows.count() - 0.3) < 0.05


def test_kmeans_segments_laws(spark, sf001):
    scaled, _ = Q.scaled_rows(tables(spark, sf001))
    train = scaled.filter("split = 'train'").cache()
    cost, centres = G.fit_kmeans(train, COUNT_COLUMNS, 4, restarts=10)
    many, _ = G.fit_kmeans(train, COUNT_COLUMNS, 4, restarts=30, seed=100)
    assert cost <= 1.05 * many
    seg = G.assign_segments(scaled, COUNT_COLUMNS, centres).collect()
    c = np.array(centres)
    for r in seg[:300]:
        d = ((c - np.array([r[k] for k in COUNT_COLUMNS])) ** 2).sum(axis=1)
        assert r.segment == int(np.flatnonzero(d == d.min())[0])


def test_sweep_and_pca_laws(spark, sf001):
    sweep = {r.k: r.inertia for r in Q.kmeans_sweep(spark, sf001, ks=[1, 2, 5], restarts=10).collect()}
    scaled, _ = Q.scaled_rows(tables(spark, sf001))
    train = scaled.filter("split = 'train'")
    tss = G.total_sum_of_squares(train, COUNT_COLUMNS)
    assert sweep[1] == pytest.approx(tss) and all(0 <= v <= tss * (1 + 1e-9) for v in sweep.values())
    pcs = Q.pca_project(spark, sf001).first()
    assert 0 < pcs.explained1 + pcs.explained2 + pcs.explained3 <= 1 + 1e-9
    assert pcs.explained1 >= pcs.explained2 >= pcs.explained3


def test_tree_importance_laws(spark, sf001):
    rows = Q.tree_importance(spark, sf001).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows) and sorted(r.rank for r in rows) == list(range(1, 8))
