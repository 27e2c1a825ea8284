"""Exact quantiles per group without holding every distinct value of a group.

A first pass brackets the wanted order statistics with approximate quantiles; a second
pass counts the rows below the bracket and gathers only the rows inside it, whose size
is a small fraction of the group set by the sketch accuracy.  The exact value is then
read from the sorted band, interpolating linearly between order statistics.  Groups
whose band misses the wanted ranks (possible only when the sketch errs beyond its
bound) are recomputed from all their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_group_quantile(df: DataFrame, groups: list[str], value: str, q: float, out: str = "quantile",
                         accuracy: int = 10000) -> DataFrame:
    """``groups`` plus the exact ``q``-quantile of ``value`` (nulls ignored, linear
    interpolation between order statistics, as ``percentile``)."""
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    eps = 3.0 / accuracy
    lo_q, hi_q = max(0.0, q - eps), min(1.0, q + eps)
    bounds = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.array(F.lit(lo_q), F.lit(hi_q)), F.lit(accuracy)).alias("_b"))
    bounds = bounds.select(*groups, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = rows.join(bounds, groups, "inner")
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    band = tagged.groupBy(*groups).agg(
        F.first("_n").alias("_n"), F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.array_sort(F.collect_list(F.when(inside, F.col("_v")))).alias("_band"))
    pos = F.lit(q) * (F.col("_n") - 1)
    k0 = F.floor(pos).cast("long")
    k1 = F.ceil(pos).cast("long")
    frac = pos - k0
    i0 = k0 - F.col("_below") + 1
    i1 = k1 - F.col("_below") + 1
    ok = (i0 >= 1) & (i1 <= F.size("_band"))
    v0 = F.try_element_at("_band", F.when(ok, i0.cast("int")))
    v1 = F.try_element_at("_band", F.when(ok, i1.cast("int")))
    picked = band.select(*groups, F.when(ok, v0 + (v1 - v0) * frac).alias(out), ok.alias("_ok"))
    missed = picked.filter(~F.col("_ok")).select(*groups)
    exact = (rows.join(missed, groups, "left_semi").groupBy(*groups)
             .agg(F.percentile("_v", F.lit(q)).alias(out)))
    return picked.filter("_ok").drop("_ok").unionByName(exact)
