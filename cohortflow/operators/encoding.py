"""Split, scaling, one-hot encoding and column alignment.

Fitted state (ranges, vocabularies) is small and collected once; applying it is plain
column arithmetic, so train and test rows, and later cohorts, get the same encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import KEY


def split_bucket(seed: int, user_col: str = "user_id"):
    """A number in [0, 1) from the md5 of ``<seed>:<user_id>``: stable per user."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(user_col)))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("long") / F.lit(float(2 ** 32))


def train_test_split(df: DataFrame, seed: int = 2, test_share: float = 0.3) -> DataFrame:
    """Add ``split`` ('train' or 'test') decided by the seed and user id only, so all
    rows of a user fall on one side.  Not stratified."""
    return df.withColumn("split", F.when(split_bucket(seed) < test_share, "test").otherwise("train"))


def fit_ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Min and max of each column, in one aggregate."""
    row = df.agg(*[F.min(c).alias(f"{c}__lo") for c in columns],
                 *[F.max(c).alias(f"{c}__hi") for c in columns]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns}


def minmax_apply(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """``(x - min) / (max - min)``, 0 for a constant column, without clipping."""
    out = df
    for c, (lo, hi) in ranges.items():
        lo = 0.0 if lo is None else float(lo)
        hi = lo if hi is None else float(hi)
        span = hi - lo
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        out = out.withColumn(c, ((x - F.lit(lo)) / F.lit(span)) if span != 0 else F.lit(0.0))
    return out


def minmax_scale(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None):
    """Scale ``columns`` by the ranges of ``fit_on`` (default ``df``); returns the scaled
    frame and the ranges."""
    ranges = fit_ranges(df if fit_on is None else fit_on, columns)
    return minmax_apply(df, ranges), ranges


def one_hot(df: DataFrame, vocabulary: dict[str, list[str]], keep: list[str] | None = None) -> DataFrame:
    """A 0/1 column ``<column>_<level>`` per vocabulary level; a value outside the
    vocabulary, or null, is 0 in all of its columns.  No level is dropped."""
    keep = list(KEY) if keep is None else keep
    cols = [F.col(c) for c in keep]
    for c, levels in vocabulary.items():
        for level in levels:
            cols.append(F.when(F.col(c).eqNullSafe(F.lit(level)), 1).otherwise(0).cast("int").alias(f"{c}_{level}"))
    return df.select(*cols)


def indicator_columns(vocabulary: dict[str, list[str]]) -> list[str]:
    return [f"{c}_{level}" for c, levels in vocabulary.items() for level in levels]


def align_columns(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Select the saved model columns in their saved order; a missing one is an error."""
    keep = list(KEY) if keep is None else keep
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing from the input: {missing}")
    return df.select(*keep, *columns)


def balanced_class_weights(df: DataFrame, label: str = "y", out: str = "weight", classes: int = 2) -> DataFrame:
    """Row weight ``n / (classes * n_class)``, also where a class has no rows.  The class counts are one small aggregate."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    expr = None
    for cls, m in counts.items():
        w = F.lit(n / (classes * m))
        expr = F.when(F.col(label) == F.lit(cls), w) if expr is None else expr.when(F.col(label) == F.lit(cls), w)
    return df.withColumn(out, expr.cast("double") if expr is not None else F.lit(None).cast("double"))


def scaling_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per split: rows, largest scaled value over all columns, and whether it passes
    (train maximum 1, or 0 when every column is constant; test maximum not 0)."""
    biggest = F.greatest(*[F.col(c) for c in columns]) if len(columns) > 1 else F.col(columns[0])
    out = df.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.max(biggest).alias("max_scaled"))
    passed = F.when(F.col("split") == "train", F.col("max_scaled").isin(0.0, 1.0)) \
        .otherwise(F.col("max_scaled") != 0.0)
    return out.withColumn("passed", F.coalesce(passed, F.lit(False)))
