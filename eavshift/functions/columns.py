"""Column expressions shared by the operators; all are built-in, JVM-side expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest(value: str | Column, order: Iterable[str | Column], where: Column | None = None) -> Column:
    """Aggregate: ``value`` of the row with the highest ``order``, among rows where ``where`` holds.

    Rows whose ordering key is null are skipped by ``max_by``, so the condition
    is folded into the key. This plans as a partial aggregate before the
    shuffle, so a hot group is collapsed on the map side.
    """
    key = F.struct(*[col(o) for o in order])
    if where is not None:
        key = F.when(where, key)
    return F.max_by(col(value), key)


def latest_non_null(value: str | Column, order: Iterable[str | Column], where: Column | None = None) -> Column:
    """Aggregate: the non-null ``value`` with the highest ``order`` ('' counts as a value)."""
    cond = col(value).isNotNull()
    if where is not None:
        cond = cond & where
    return latest(value, order, cond)


def differs(a: str | Column, b: str | Column) -> Column:
    """Null-safe inequality: null versus '' differs, null versus null does not."""
    return ~col(a).eqNullSafe(col(b))


def count_where(cond: Column) -> Column:
    """Aggregate: the number of rows where ``cond`` is true, as bigint."""
    return F.count(F.when(cond, F.lit(1)))


def filled_count(columns: Iterable[str | Column]) -> Column:
    """Row expression: how many of ``columns`` are non-null."""
    parts = [F.when(col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out.cast("int")


def stripped(c: str | Column) -> Column:
    """Text without Unicode white space at its ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def typed_null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down, as bigint."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
