"""Operators checked against brute-force Python on small random inputs built here,
with ties and repeats on purpose."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import impute as I
from cohortflow.operators import paths as P
from cohortflow.operators import segments as G
from cohortflow.operators.cells import Cells

D1 = dt.date(2024, 1, 1)


def count_paths(tokens, path):
    """Non-overlapping left-to-right matches of ``path`` in ``tokens``."""
    i = n = 0
    while i + len(path) <= len(tokens):
        if tokens[i:i + len(path)] == path:
            n += 1
            i += len(path)
        else:
            i += 1
    return n


@pytest.mark.parametrize("seed,bucket", [(1, 60), (2, 1), (3, 2), (4, 600)])
def test_path_counts_match_a_scan(spark, seed, bucket):
    rnd = random.Random(seed)
    alphabet = ["a", "b", "c"]
    paths = {"p_ab": ["a", "b"], "p_abc": ["a", "b", "c"], "p_aa": ["a", "a"], "p_aba": ["a", "b", "a"],
             "p_bcab": ["b", "c", "a", "b"]}
    rows, expected = [], {}
    for u in range(40):
        seq = [rnd.choice(alphabet) for _ in range(rnd.randint(1, 16))]
        base = dt.datetime(2024, 1, 1, 8)
        for i, tok in enumerate(seq):
            # equal event times on purpose, and gaps, so buckets hold one token or several
            sec = i // 2 + 3 * (i // 5)
            rows.append((f"u{u}", D1, base + dt.timedelta(seconds=sec), base + dt.timedelta(seconds=i), tok))
        expected[f"u{u}"] = {k: count_paths(seq, p) for k, p in paths.items()}
    tokens = spark.createDataFrame(rows, "user_id string, cohort_date date, event_time timestamp_ntz, "
                                         "receive_time timestamp_ntz, token string")
    cohorts = tokens.select(*KEY).distinct()
    records = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(records)
    for most in (usual, "3"):  # buckets may be cut anywhere
        spark.conf.set(records, most)
        got = {r.user_id: {k: r[k] for k in paths}
               for r in P.path_counts(cohorts, tokens, paths, bucket_seconds=bucket).collect()}
        spark.conf.set(records, usual)
        assert got == expected


def knn_brute(rows, features, k=5):
    donors = sorted([r for r in rows if r["gender"] in ("male", "female")], key=lambda r: (r["user_id"], r["cohort_date"]))
    out = {}
    for r in rows:
        if r["gender"] is None or r["gender"] == "unknown":
            ranked = sorted(donors, key=lambda d: (sum((r[f] - d[f]) ** 2 for f in features), d["user_id"], d["cohort_date"]))
            votes = {}
            for d in ranked[:k]:
                votes[d["gender"]] = votes.get(d["gender"], 0) + 1
            out[r["user_id"]] = min(votes, key=lambda g: (-votes[g], g)) if votes else None
        else:
            out[r["user_id"]] = r["gender"]
    return out


@pytest.mark.parametrize("seed,largest,count,in_cell", [(1, 3, 60, 128), (2, 40, 60, 4), (3, 300, 800, 8)])
def test_knn_matches_brute_force(spark, monkeypatch, seed, largest, count, in_cell):
    monkeypatch.setattr(I, "IN_CELL", in_cell)
    rnd = random.Random(seed)
    features = ["a", "b"]
    rows = [{"user_id": f"far{i}", "cohort_date": D1, "a": a, "b": b, "gender": None} for i, (a, b) in enumerate([(10 ** 6, 0), (-50, 10 ** 9)])]
    for i in range(count):
        g = rnd.choice(["male", "female", "female", "unknown", None, "other"])
        rows.append({"user_id": f"u{i:03d}", "cohort_date": D1, "a": rnd.randint(0, largest), "b": rnd.randint(-2, 2), "gender": g})
    df = spark.createDataFrame([(r["user_id"], r["cohort_date"], r["a"], r["b"], r["gender"]) for r in rows],
                               "user_id string, cohort_date date, a long, b long, gender string")
    got = {r.user_id: r.gender for r in I.knn_impute(df, features).collect()}
    expected = knn_brute(rows, features)
    for r in rows:
        if r["gender"] == "other":
            expected[r["user_id"]] = "other"
    assert got == expected


def test_knn_with_few_donors_uses_all(spark):
    df = spark.createDataFrame([("a", D1, 0, "male"), ("b", D1, 5, "female"), ("c", D1, 1, None)],
                               "user_id string, cohort_date date, x long, gender string")
    got = {r.user_id: r.gender for r in I.knn_impute(df, ["x"]).collect()}
    assert got["c"] == "female"


@pytest.mark.parametrize("genders", [("male", "female", "other"), ("unknown", None, "other"), ()])
def test_knn_without_unknowns_or_donors_changes_nothing(spark, genders):
    rows = [(f"u{i}", D1, i, g) for i, g in enumerate(genders)]
    df = spark.createDataFrame(rows, "user_id string, cohort_date date, x long, gender string")
    assert sorted(map(tuple, I.knn_impute(df, ["x"]).collect())) == rows


def test_cells_miss_no_point_and_skip_most():
    rng = np.random.default_rng(4)
    points = np.unique(np.minimum(rng.geometric(0.3, (20_000, 3)) - 1, 30) * rng.integers(0, 2, (20_000, 3)), axis=0).astype(float)
    cells = Cells(points[::2], 10)
    held = cells.of(points)
    assert np.bincount(held, minlength=cells.count).min() >= 10
    low, high = np.full((2, cells.count, 3), np.nan)
    for cell in range(cells.count):
        low[cell], high[cell] = points[held == cell].min(axis=0), points[held == cell].max(axis=0)
    cells.fit(low, high)
    asked = np.vstack([points[::40], [[1e6, 0, 0], [0, 500, 400]]])
    squared = np.array([np.sort(((points - x) ** 2).sum(axis=1))[4] for x in asked])
    visited = cells.within(asked, squared)
    for x, reach, found in zip(asked, squared, visited):
        assert set(held[((points - x) ** 2).sum(axis=1) <= reach]) <= set(found)
    assert np.mean([len(v) for v in visited]) < 0.1 * cells.count and len(visited[-2]) < 0.1 * cells.count


def test_pca_matches_numpy(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(200, 4)) @ np.diag([3.0, 2.0, 1.0, 0.5])
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in x], "a double, b double, c double, d double")
    model = G.fit_pca(df, ["a", "b", "c", "d"], 3)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    for i, comp in enumerate(model["components"]):
        v = vecs[:, np.argsort(vals)[::-1][i]]
        assert abs(abs(np.dot(v, comp)) - 1) < 1e-9
        assert comp[int(np.argmax(np.abs(comp)))] > 0
    assert model["explained"] == pytest.approx(list(np.sort(vals)[::-1][:3] / vals.sum()))
    proj = G.pca_apply(df.withColumn("user_id", F.lit("u")).withColumn("cohort_date", F.lit(D1)), model).collect()
    centred = x - x.mean(axis=0)
    assert [r.pc1 for r in proj] == pytest.approx(list(centred @ np.array(model["components"][0])))


def test_kmeans_laws_on_planted_clusters(spark):
    rnd = np.random.default_rng(1)
    centres = np.array([[0, 0], [5, 5], [0, 5], [5, 0]], dtype=float)
    pts = np.vstack([c + rnd.normal(scale=0.2, size=(50, 2)) for c in centres])
    df = spark.createDataFrame([(f"u{i}", D1, float(p[0]), float(p[1])) for i, p in enumerate(pts)],
                               "user_id string, cohort_date date, a double, b double")
    cost, found = G.fit_kmeans(df, ["a", "b"], 4, restarts=4)
    assert found == sorted(found)
    assert sorted(np.round(found).tolist()) == sorted(centres.tolist())
    seg = G.assign_segments(df, ["a", "b"], found).collect()
    for r in seg:
        d = [(r.a - c[0]) ** 2 + (r.b - c[1]) ** 2 for c in found]
        assert r.segment == int(np.argmin(d))
    assert cost == pytest.approx(G.inertia(df, ["a", "b"], found), rel=1e-6)
    sweep = dict(G.kmeans_sweep(df, ["a", "b"], ks=[1, 2, 4, 6], restarts=3))
    tss = float(((pts - pts.mean(axis=0)) ** 2).sum())
    assert sweep[1] == pytest.approx(tss)
    assert all(0 <= v <= tss + 1e-9 for v in sweep.values())


@pytest.mark.parametrize("q", [0.0, 0.25, 0.99, 1.0])
def test_group_quantile_is_exact(spark, q):
    from cohortflow.functions.quantiles import exact_group_quantile
    rnd = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rnd.exponential(size=5000)] + [("b", 1.0), ("b", 1.0), ("b", 3.0)] + \
        [("c", 2.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.quantile for r in exact_group_quantile(df, ["g"], "v", q, accuracy=100).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12)
    assert "d" not in got
