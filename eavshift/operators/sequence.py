"""Order-dependent scans over each key's rows without putting a hot key into one task.

A window partitioned by legacy user would hand a user who owns a third of all
rows to a single task. These scans cut each key's rows into blocks of ``base``
consecutive order values. What a block needs to know of the blocks before or
after it is one value, worked out from one total per block and added to the
block as an edge row. A window over each block then gives the answer, and the
edge rows are dropped. The rows are read twice and never joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BASE = 1 << 20

_BEFORE = (Window.unboundedPreceding, -1)
_AFTER = (1, Window.unboundedFollowing)


def with_edges(df: DataFrame, keys: list[str], block: Column, totals: dict[str, Callable[[Column], Column]],
               frame: tuple[int, int] = _BEFORE) -> DataFrame:
    """Add ``_block`` and ``_edge``, and to each block one edge row with the ``totals`` of the blocks before (or after) it.

    ``totals`` names columns and how they are aggregated; an edge row has only
    these, the keys and the block. A block with nothing before it has no edge row.
    """
    rows = df.withColumn("_block", block)
    each = rows.groupBy(*keys, "_block").agg(*[total(F.col(c)).alias(c) for c, total in totals.items()])
    others = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    edges = each.select(
        *keys, "_block", *[total(F.col(c)).over(others).alias(c) for c, total in totals.items()],
        F.lit(True).alias("_edge"),
    ).where(F.coalesce(*[F.col(c).cast("string") for c in totals]).isNotNull())
    return rows.withColumn("_edge", F.lit(False)).unionByName(edges, allowMissingColumns=True)


def _scan(df: DataFrame, keys: list[str], order: str, value: str, out: str, base: int,
          total: Callable[[Column], Column], frame: tuple[int, int]) -> DataFrame:
    at = F.floor(F.col(order) / F.lit(base)).cast("bigint")
    outside = F.col("_block") * base - 1 if frame == _BEFORE else (F.col("_block") + 1) * base
    rows = with_edges(df.withColumn("_value", F.col(value)), keys, at, {"_value": total}, frame)
    place = F.when(F.col("_edge"), outside).otherwise(F.col(order))
    block = Window.partitionBy(*keys, "_block").orderBy("_place").rangeBetween(*frame)
    return (
        rows.withColumn("_place", place).withColumn(out, total(F.col("_value")).over(block))
        .where(~F.col("_edge")).drop("_block", "_edge", "_value", "_place")
    )


def prior_max(df: DataFrame, keys: list[str], order: str, value: str, out: str,
              base: int = DEFAULT_BASE) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows of the same keys with a smaller ``order``."""
    return _scan(df, keys, order, value, out, base, F.max, _BEFORE)


def next_order(df: DataFrame, keys: list[str], order: str, out: str, base: int = DEFAULT_BASE) -> DataFrame:
    """Add ``out``: the smallest ``order`` greater than this row's among rows of the same keys."""
    return _scan(df, keys, order, order, out, base, F.min, _AFTER)


def running(df: DataFrame, keys: list[str], block: Column, order: list[Column],
            totals: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace each column of ``totals`` by its aggregate over the key's rows up to and with this one.

    ``block`` never falls as the rows go on in ``order``, and the order is
    total up to rows that are equal.
    """
    rows = with_edges(df, keys, block, totals)
    so_far = Window.partitionBy(*keys, "_block").orderBy(F.col("_edge").desc(), *order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.select(*[c for c in rows.columns if c not in totals], *[total(F.col(c)).over(so_far).alias(c) for c, total in totals.items()])
        .where(~F.col("_edge")).select(*df.columns)
    )
