"""Nearest-neighbour imputation of a category from numeric activity.

Exact k-nearest-neighbour vote, as joins.  Activity vectors are small counts, so many rows share a
vector: donors are reduced to the ``k`` of each vector that could ever be chosen (smallest keys), and
equal targets are answered once.

Space is cut into cells by a tree built from a sample of the donors.  A target first looks into its own
cell, which holds at least ``k`` donors.  No closer donor can then lie farther away than the ``k``-th of them,
so the target visits only those other cells that reach into this distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators.cells import Cells
from cohortflow.session import materialize

IN_CELL = 128  # donor vectors in a cell, more where there would be over ``MOST_CELLS``
MOST_CELLS = 16_384
SAMPLED = 100_000


def _donor_entries(donors: DataFrame, features: list[str], label: str, k: int) -> DataFrame:
    """Per distinct vector, its ``k`` smallest-keyed donors.  The row-number filter is
    planned as a group limit that also runs before the shuffle."""
    w = Window.partitionBy(*features).orderBy(*KEY)
    return (donors.select(*KEY, *features, F.col(label).alias("_label"))
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k))


def _vectors(columns: tuple[pd.Series, ...]) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype=float) for c in columns])


def _donor_cells(entries: DataFrame, features: list[str], k: int) -> Cells:
    """Cells with about ``IN_CELL`` donor vectors each, from a sample of ``SAMPLED`` at most."""
    vectors = entries.filter(F.col("_rn") == 1).select(*features)
    total = vectors.count()
    share = min(1.0, SAMPLED / max(1, total))
    chosen = vectors.filter(F.pmod(F.xxhash64(*features), F.lit(1_000_000)) < int(share * 1_000_000))
    points = chosen.toPandas().to_numpy(dtype=float)
    return Cells(points, max(k, round(IN_CELL * share), len(points) // MOST_CELLS))


def _nearest(visits: DataFrame, entries: DataFrame, features: list[str], k: int, known: DataFrame | None = None) -> DataFrame:
    """The ``k`` donors nearest to each target vector in the cells it visits, and among those ``known``."""
    donors = entries.select(*KEY, "_label", "_cell", *[F.col(f).alias(f"_v{i}") for i, f in enumerate(features)])
    distance = sum(((F.col(f) - F.col(f"_v{i}")) ** 2 for i, f in enumerate(features)), F.lit(0))
    found = visits.join(donors, "_cell").select(*features, *KEY, "_label", distance.alias("_distance"))
    found = found if known is None else found.unionByName(known)
    w = Window.partitionBy(*features).orderBy("_distance", *KEY)
    return found.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def nearest_votes(targets: DataFrame, entries: DataFrame, features: list[str], k: int) -> DataFrame:
    """``features`` and ``_imputed`` for all target vectors; there must be donors."""
    cells = _donor_cells(entries, features, k)

    def cell_of(*columns: Column) -> Column:
        return F.pandas_udf(lambda *v: pd.Series(cells.of(_vectors(v))), "int")(*columns)

    placed = materialize(entries.withColumn("_cell", cell_of(*features)))
    extents = placed.groupBy("_cell").agg(*[end(f).alias(f"{end.__name__}_{f}") for end in (F.min, F.max) for f in features]).toPandas()
    low, high = np.full((2, cells.count, len(features)), np.nan)
    low[extents["_cell"]], high[extents["_cell"]] = (extents[[f"{end}_{f}" for f in features]] for end in ("min", "max"))
    cells.fit(low, high)

    def others(*columns: Column) -> Column:
        """The cells within the distance in the last column, but for the target's own."""
        def find(*v: pd.Series) -> pd.Series:
            points = _vectors(v[:-1])
            return pd.Series([[c for c in near if c != own] for near, own in zip(cells.within(points, v[-1].to_numpy()), cells.of(points))])
        return F.pandas_udf(find, "array<int>")(*columns)

    near = materialize(_nearest(targets.withColumn("_cell", cell_of(*features)), placed, features, k))
    reach = near.groupBy(*features).agg(F.max("_distance").alias("_farthest"))
    visits = reach.select(*features, F.explode(others(*features, "_farthest")).alias("_cell"))
    return _nearest(visits, placed, features, k, near).groupBy(*features).agg(F.mode("_label", True).alias("_imputed"))


def knn_impute(df: DataFrame, features: list[str], label: str = "gender", k: int = 5,
               donor_values=("male", "female"), target_values=("unknown",), donor_filter=None) -> DataFrame:
    """Replace ``label`` values in ``target_values``, and nulls, by the majority label of
    the ``k`` nearest donors (rows with a label in ``donor_values``) by Euclidean
    distance over the whole numbers in ``features`` (nulls as 0).  ``donor_filter`` restricts the
    donors, for example to training rows, so that no test row informs the fill.

    Distance ties go to the smaller ``(user_id, cohort_date)``; vote ties to the smaller
    label.  With fewer than ``k`` donors all are used, and without any nothing changes.  Donor rows are
    unchanged.
    """
    filled = df.fillna(0, subset=features)
    whole = filled.withColumns({f: F.col(f).cast("long") for f in features})
    is_donor = F.coalesce(F.col(label).isin(list(donor_values)), F.lit(False))
    is_target = F.col(label).isNull() | F.col(label).isin(list(target_values))
    donors = whole.filter(is_donor if donor_filter is None else is_donor & donor_filter)
    entries = materialize(_donor_entries(donors, features, label, k))
    targets = materialize(whole.filter(is_target).select(*features).distinct())
    if entries.isEmpty() or targets.isEmpty():
        return df
    out = filled.join(nearest_votes(targets, entries, features, k), features, "left")
    return out.select(*[F.when(is_target, F.col("_imputed")).otherwise(F.col(label)).alias(label) if c == label
                        else F.col(c) for c in df.columns])
