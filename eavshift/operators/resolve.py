"""Matching legacy ids to existing records and attaching their attribute rows.

A *matched mapping* is a distinct (legacy_id, profile_id) pair of the ID map
whose profile_id equals a stored key exactly: case and blanks count and a null
target matches nothing. The original job probed the profile table once per
mapping; here it is one semi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTE_ROW = ("legacy_id", "fieldid", "value", "seq")
ROWS_PER_TASK = 500_000


def mapping_pairs(id_map: DataFrame) -> DataFrame:
    """Distinct (legacy_id, profile_id) pairs with both ids present."""
    return (
        id_map.select("legacy_id", "profile_id")
        .where(F.col("legacy_id").isNotNull() & F.col("profile_id").isNotNull())
        .distinct()
    )


def matched_mappings(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """(legacy_id, profile_id) for every distinct pair whose target record exists.

    De-duplication runs before the semi-join, so its shuffle is keyed by the
    whole pair and a profile targeted by many legacy ids is spread out; the
    semi-join's remaining skew is split by adaptive execution.
    """
    targets = profiles.select(F.col(key).alias("profile_id"))
    return mapping_pairs(id_map).join(targets, "profile_id", "left_semi").select("legacy_id", "profile_id")


def in_small_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` to as many tasks as keep each at about ROWS_PER_TASK.

    A later grouping by these keys, or by more, then holds no more groups in
    memory at once, however large the table or its files are.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, rows.count() // ROWS_PER_TASK + 1), *keys)


def distinct_rows(attributes: DataFrame, columns=ATTRIBUTE_ROW) -> DataFrame:
    """The attribute table with repeated deliveries collapsed to one row."""
    return attributes.select(*columns).distinct()


def attach_attributes(matched: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every matched pair joined to every distinct attribute row of its legacy id.

    Field ids are not checked here. Rows with a null legacy_id never join.
    The hot-key side of this join is the attribute table; adaptive execution
    splits its skewed partitions.
    """
    rows = distinct_rows(attributes.where(F.col("legacy_id").isNotNull()))
    return rows.join(matched, "legacy_id").select("profile_id", "legacy_id", "fieldid", "value", "seq")


def lookup_attributes(attributes: DataFrame, legacy_id: int) -> DataFrame:
    """All stored rows of one legacy user, copies included; the filter reaches the scan."""
    return attributes.select("fieldid", "value", "legacy_id", "seq").where(F.col("legacy_id") == F.lit(legacy_id))


def lookup_profile(profiles: DataFrame, key_value: str, key: str = "userid") -> DataFrame:
    """The stored record whose key equals ``key_value`` exactly."""
    return profiles.where(F.col(key) == F.lit(key_value))
