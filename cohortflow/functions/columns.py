"""Column expressions shared by the operators.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(c: Column | str) -> Column:
    """True only for a true value; null is not true."""
    return F.coalesce(_col(c), F.lit(False)) == F.lit(True)


def flag(c: Column) -> Column:
    """0/1 integer of a condition, null counting as 0."""
    return F.when(is_true(c), 1).otherwise(0).cast("int")


def exists_flag(c: Column | str) -> Column:
    """1 when a left-joined existence marker is present, else 0."""
    return F.when(_col(c).isNotNull(), 1).otherwise(0).cast("int")


def eq_exact(c: Column | str, value: str) -> Column:
    """Null-safe exact equality: a null value is never equal."""
    return _col(c).eqNullSafe(F.lit(value))


def in_list(c: Column | str, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; null is not a member."""
    return is_true(_col(c).isin(list(values)))


def weekend_flag(d: Column | str) -> Column:
    """1 on Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.when(F.weekday(_col(d)) >= 5, 1).otherwise(0).cast("int")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Naive (timestamp_ntz) times carry no zone.  These conversions read them as if they
# were UTC, so arithmetic on them never depends on the session time zone.
def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a naive time, by the wall clock."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(c))


def ntz_as_instant(c: Column | str) -> Column:
    """A naive time as the instant with the same UTC wall clock (for watermarks)."""
    return F.timestamp_micros(ntz_micros(c))


def instant_as_ntz(c: Column | str) -> Column:
    """The inverse of ``ntz_as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _epoch_ntz())
