"""Profiles and feature screens: numeric and categorical summaries, pairwise
correlation and the frequency chi-square score.  Each is one aggregate over the rows;
only the per-feature result (a handful of rows) is reshaped."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(row_struct_cols: list, df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array(*row_struct_cols)).alias("s")).select("s.*")


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, mean, sample std (null below 2 values), min, quartiles (linear interpolation)
    and max per column, nulls ignored."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.when(F.count(c) >= 2, F.stddev_samp(x)).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__q")[0].alias("p25"), F.col(f"{c}__q")[1].alias("p50"),
                     F.col(f"{c}__q")[2].alias("p75"), F.col(f"{c}__max").alias("max")) for c in columns]
    return _stack(rows, wide)


def categorical_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null count, distinct values, the most frequent value (ties to
    the smallest by code point) and its count.  Values are compared exactly."""
    long = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).cast("string").alias("value"))
                                            for c in columns])).alias("s"))
            .select("s.*").filter(F.col("value").isNotNull()))
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    top = freq.groupBy("column_name").agg(
        F.sum("freq").alias("n"), F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value"))).alias("best"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(top, "column_name", "left").select(  # a column without values has a row too
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.col("best.value").alias("top"), F.coalesce(-F.col("best.neg"), F.lit(0)).alias("freq"))


def correlation_pairs(df: DataFrame, columns: list[str], threshold: float = 0.6) -> DataFrame:
    """Pearson r for every pair ``col_a < col_b`` (by name) from one aggregate of sums;
    null when a column is constant.  ``flagged`` when ``|r| > threshold``."""
    cols = sorted(columns)
    x = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[c]).alias(f"s_{c}") for c in cols] + [F.sum(x[c] * x[c]).alias(f"q_{c}") for c in cols]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs += [F.sum(x[a] * x[b]).alias(f"p_{a}__{b}") for a, b in pairs]
    wide = df.agg(*aggs)
    n = F.col("n").cast("double")

    def var(c):
        return n * F.col(f"q_{c}") - F.col(f"s_{c}") * F.col(f"s_{c}")
    rows = []
    for a, b in pairs:
        cov = n * F.col(f"p_{a}__{b}") - F.col(f"s_{a}") * F.col(f"s_{b}")
        den = F.sqrt(var(a)) * F.sqrt(var(b))
        r = F.when((var(a) > 0) & (var(b) > 0), cov / den)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    out = _stack(rows, wide)
    return out.withColumn("flagged", F.coalesce(F.abs("r") > F.lit(threshold), F.lit(False)))


@F.pandas_udf(T.DoubleType())
def _chi2_p_value(score: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return score.map(lambda s: None if pd.isna(s) else math.erfc(math.sqrt(s / 2.0))).astype("float64")


def chi2_rank(df: DataFrame, columns: list[str], label: str = "y") -> DataFrame:
    """Frequency chi-square of each non-negative feature against a 0/1 label: observed
    is the feature sum per class, expected the class share times the feature total.
    Ranked by p-value, ties by name, nulls last."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n1")]
    for c in columns:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.sum(x).alias(f"t_{c}"), F.sum(F.when(F.col(label) == 1, x).otherwise(0.0)).alias(f"o1_{c}"),
                 F.min(x).alias(f"m_{c}")]
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        total, o1 = F.col(f"t_{c}"), F.col(f"o1_{c}")
        o0 = total - o1
        share1 = F.col("n1").cast("double") / F.col("n")
        e1, e0 = share1 * total, (F.lit(1.0) - share1) * total
        score = (F.try_divide((o0 - e0) * (o0 - e0), e0) + F.try_divide((o1 - e1) * (o1 - e1), e1))
        score = F.when(total != 0, score)
        rows.append(F.struct(F.lit(c).alias("feature"), score.alias("score"), F.col(f"m_{c}").alias("min_value")))
    out = _stack(rows, wide)
    negative = out.filter(F.col("min_value") < 0).select("feature").collect()
    if negative:
        raise ValueError(f"chi-square needs non-negative features: {[r[0] for r in negative]}")
    out = out.withColumn("p_value", _chi2_p_value("score")).drop("min_value")
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
