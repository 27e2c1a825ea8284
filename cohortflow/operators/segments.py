"""Segmentation of scaled first-day behaviour: PCA projection, k-means sweeps and
segments, and per-segment reports.

The PCA covariance is one aggregate of sums (a ``d x d`` matrix, model-sized) and the
eigen-decomposition runs on it alone.  k-means fits run on distinct feature vectors
with their counts as weights, which gives the same objective as the rows.  Where there
are too many distinct vectors, as in continuous data, they run on a weighted summary of
all rows (see ``weighted_vectors``), and costs are then taken over all rows.  Restarts run
as concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.ml.models import retry_transient
from cohortflow.session import materialize

# Distinct vectors that k-means is fitted on; more are summarised by about as many.
MOST_VECTORS = 200_000


def covariance(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean vector, sample covariance and row count from one aggregate."""
    x = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns}
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[c]).alias(f"s{i}") for i, c in enumerate(columns)]
    aggs += [F.sum(x[a] * x[b]).alias(f"p{i}_{j}") for i, a in enumerate(columns) for j, b in enumerate(columns)
             if j >= i]
    row = df.agg(*aggs).first()
    n, d = row["n"], len(columns)
    s = np.array([row[f"s{i}"] or 0.0 for i in range(d)])
    p = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            p[i, j] = p[j, i] = row[f"p{i}_{j}"] or 0.0
    mean = s / n if n else np.zeros(d)
    cov = (p - n * np.outer(mean, mean)) / (n - 1) if n > 1 else np.zeros((d, d))
    return mean, cov, n


def fit_pca(df: DataFrame, columns: list[str], k: int = 3) -> dict:
    """Top-``k`` unit eigenvectors of the sample covariance, each signed so that its
    largest-magnitude entry is positive, with their shares of total variance."""
    mean, cov, _ = covariance(df, columns)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for i in order:
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v.tolist())
    total = float(np.sum(vals))
    explained = [float(vals[i] / total) if total > 0 else 0.0 for i in order]
    return {"columns": columns, "mean": mean.tolist(), "components": comps, "explained": explained}


def pca_apply(df: DataFrame, model: dict, keep: list[str] | None = None) -> DataFrame:
    """Project centred rows: ``pc<i>`` and the constant ``explained<i>`` columns."""
    keep = list(KEY) if keep is None else keep
    cols = [F.col(c) for c in keep]
    for i, comp in enumerate(model["components"], start=1):
        expr = None
        for c, m, w in zip(model["columns"], model["mean"], comp):
            term = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) * F.lit(w)
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"pc{i}"))
    for i, e in enumerate(model["explained"], start=1):
        cols.append(F.lit(e).alias(f"explained{i}"))
    return df.select(*cols)


def weighted_vectors(df: DataFrame, columns: list[str], most: int = MOST_VECTORS, seed: int = 0) -> tuple[DataFrame, bool]:
    """Vectors ``features`` with weights ``w`` that stand for all rows, and whether they are exact.

    Up to about ``most`` distinct vectors are returned with their row counts.  Of more, about ``most`` rows are
    drawn, half of the chance equal for all rows and half in proportion to the squared distance from the mean, so that
    far groups are not missed; a row weighs the inverse of its chance.  The cost of any centres over the summary is then close to
    their cost over all rows, and memory doesn't grow with the rows."""
    rows = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]).withColumn("w", F.lit(1.0))
    exact = rows.agg(F.approx_count_distinct(F.xxhash64(*columns), 0.02)).first()[0] <= most
    if not exact:
        mean, cov, n = covariance(df, columns)
        chance = F.least(F.lit(1.0), most * (0.5 / n + _squared_distance(columns, mean) * (0.5 / (np.trace(cov) * (n - 1)))))
        rows = rows.withColumn("w", 1 / chance).filter(F.rand(seed) * F.col("w") < 1)
    grouped = rows.groupBy(*columns).agg(F.sum("w").alias("w"))
    return VectorAssembler(inputCols=columns, outputCol="features").transform(grouped).select("features", "w"), exact


def total_sum_of_squares(df: DataFrame, columns: list[str]) -> float:
    _, cov, n = covariance(df, columns)
    return float(np.trace(cov) * (n - 1)) if n > 1 else 0.0


def _fit_one(points: DataFrame, k: int, seed: int, max_iter: int, init: str):
    est = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="w", featuresCol="features", initMode=init, tol=1e-6)
    model = retry_transient(lambda: est.fit(points))
    return model.summary.trainingCost, [c.tolist() for c in model.clusterCenters()]


def _fit_many(df: DataFrame, columns: list[str], jobs: list[tuple[int, int]], max_iter: int, init: str,
              parallelism: int, most: int, rows_per_partition: int = 200_000) -> dict[int, tuple[float, list]]:
    """Run the (k, seed) fits as concurrent Spark jobs over one weighted point set, in as few partitions as it needs
    (iterative fits pay a task per partition per iteration).  Returns the best cost and centres of each k."""
    points, exact = weighted_vectors(df, columns, most)
    # MLlib picks first centres without regard to weights: on a summary each way of picking them misses some optima.
    inits = [init] if exact else ["k-means||", "random"]
    points = materialize(points)
    points = points.coalesce(max(1, -(-points.count() // rows_per_partition))).persist()
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fits = list(pool.map(lambda job: (job[0], _fit_one(points, job[0], job[1], max_iter, inits[job[1] % len(inits)])), jobs))
    finally:
        points.unpersist()
    best = {k: min((fit for j, fit in fits if j == k), key=lambda f: f[0]) for k, _ in jobs}
    if exact:
        return best
    costs = inertias(df, columns, [centres for _, centres in best.values()])
    return {k: (cost, centres) for cost, (k, (_, centres)) in zip(costs, best.items())}


def fit_kmeans(df: DataFrame, columns: list[str], k: int, restarts: int = 10, seed: int = 0,
               max_iter: int = 30, parallelism: int = 8, init: str = "k-means||",
               most: int = MOST_VECTORS) -> tuple[float, list[list[float]]]:
    """Best of ``restarts`` seeded k-means fits by within-cluster sum of squares.
    Returns the inertia over all rows and the centres sorted lexicographically."""
    if k == 1:
        mean, _, _ = covariance(df, columns)
        return total_sum_of_squares(df, columns), [mean.tolist()]
    cost, centres = _fit_many(df, columns, [(k, s) for s in range(seed, seed + restarts)], max_iter, init, parallelism, most)[k]
    return float(cost), sorted(centres)


def _squared_distance(columns: list[str], centre):
    expr = None
    for c, v in zip(columns, centre):
        diff = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(float(v))
        expr = diff * diff if expr is None else expr + diff * diff
    return expr


def assign_segments(df: DataFrame, columns: list[str], centres: list[list[float]],
                    out: str = "segment") -> DataFrame:
    """Index of the nearest centre, ties to the lower index, as column arithmetic."""
    dists = [_squared_distance(columns, centre) for centre in centres]
    numbered = [F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)]
    best = F.least(*numbered) if len(numbered) > 1 else numbered[0]
    return df.withColumn(out, best["i"].cast("int"))


def inertias(df: DataFrame, columns: list[str], centre_sets: list[list[list[float]]]) -> list[float]:
    """For each set of centres, the sum of squared distances of all rows to their nearest one, in one pass."""
    sums = []
    for centres in centre_sets:
        nearest = F.array_min(F.array(*[_squared_distance(columns, centre) for centre in centres]))
        sums.append(F.coalesce(F.sum(nearest), F.lit(0.0)))
    return list(df.agg(*sums).first())


def inertia(df: DataFrame, columns: list[str], centres: list[list[float]]) -> float:
    """Sum of squared distances of rows to their nearest centre."""
    return inertias(df, columns, [centres])[0]


def kmeans_sweep(df: DataFrame, columns: list[str], ks=range(1, 20), restarts: int = 10, seed: int = 0,
                 max_iter: int = 30, parallelism: int = 8, init: str = "random",
                 most: int = MOST_VECTORS) -> list[tuple[int, float]]:
    """Best inertia of ``restarts`` seeded fits for each k; k = 1 is the total sum of
    squares about the mean.  All fits share one weighted point set."""
    ks = list(ks)
    tss = total_sum_of_squares(df, columns)
    jobs = [(k, s) for k in ks if k > 1 for s in range(seed, seed + restarts)]
    fits = _fit_many(df, columns, jobs, max_iter, init, parallelism, most) if jobs else {}
    return [(int(k), tss if k == 1 else float(fits[k][0])) for k in ks]


def segment_profile(df: DataFrame, segment: str, columns: list[str]) -> DataFrame:
    """Rows and the mean of each column (nulls as 0) per segment."""
    return df.groupBy(segment).agg(F.count(F.lit(1)).alias("n_rows"),
                                   *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c)
                                     for c in columns])


def centroid_distances(profile: DataFrame, segment: str, columns: list[str]) -> DataFrame:
    """Euclidean distance between every pair of segment means (``seg_a < seg_b``).
    The profile has one row per segment, so the pairs are segments, not users."""
    a = profile.select(F.col(segment).alias("seg_a"), F.array(*[F.col(c) for c in columns]).alias("va"))
    b = profile.select(F.col(segment).alias("seg_b"), F.array(*[F.col(c) for c in columns]).alias("vb"))
    pairs = a.join(b, F.col("seg_a") < F.col("seg_b"), "inner")
    sq = F.aggregate(F.zip_with("va", "vb", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)
    return pairs.select(F.col("seg_a").cast("int"), F.col("seg_b").cast("int"), F.sqrt(sq).alias("distance"))


def retention_by_segment(df: DataFrame, segment: str, label: str = "y") -> DataFrame:
    out = df.groupBy(segment).agg(F.count_if(F.col(label) == 0).alias("churned"),
                                  F.count_if(F.col(label) == 1).alias("retained"))
    return out.withColumn("retained_rate", F.col("retained") / (F.col("churned") + F.col("retained")))


def segment_indicators(df: DataFrame, segment: str, k: int, prefix: str = "kmeans_") -> DataFrame:
    """``<prefix><i>`` = 1 when the segment is ``i``, for i < k; the segment column goes."""
    out = df
    for i in range(k):
        out = out.withColumn(f"{prefix}{i}", F.when(F.col(segment) == i, 1).otherwise(0).cast("int"))
    return out.drop(segment)


def segment_map(pcs: DataFrame, segments: DataFrame, segment: str = "segment") -> DataFrame:
    """Rows and mean principal-component position per segment."""
    rows = pcs.join(segments.select(*KEY, segment), KEY, "inner")
    return rows.groupBy(segment).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("pc1").alias("pc1"),
                                     F.avg("pc2").alias("pc2"), F.avg("pc3").alias("pc3"))
