"""Stacking feature batches computed separately (per day, per source)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def append_batches(batches: list[DataFrame]) -> DataFrame:
    """Union by column name; a column absent from a batch is null in its rows.  No row
    is dropped or de-duplicated."""
    if not batches:
        raise ValueError("no batches to append")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
