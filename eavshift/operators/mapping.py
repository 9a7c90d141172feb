"""Reports on the ID map: what cannot match, what conflicts and what could be repaired.

Every report works on distinct ID-map rows or distinct (legacy_id, profile_id)
pairs, so repeated map rows never inflate a count. Matching is exact (case and
blanks count), as in the backfill itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from eavshift.functions.columns import count_where, stripped
from eavshift.operators.resolve import mapping_pairs, matched_mappings

MAP_ROW = ("legacy_id", "profile_id", "username")


def _existing(profiles: DataFrame, key: str) -> DataFrame:
    return profiles.select(F.col(key).alias("profile_id"), F.lit(True).alias("_exists"))


def unmatched_rows(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """Distinct map rows that reach no record: a null target or one equal to no key."""
    rows = id_map.select(*MAP_ROW).distinct()
    reason = (
        F.when(F.col("profile_id").isNull(), F.lit("null_target"))
        .when(F.col("_exists").isNull(), F.lit("no_profile"))
    )
    return (
        rows.join(_existing(profiles, key), "profile_id", "left")
        .select(*MAP_ROW, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def shared_targets(matched: DataFrame) -> DataFrame:
    """Profiles matched from two or more legacy ids, with the count and the winning (highest) id."""
    return (
        matched.groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("legacy_ids"), F.max("legacy_id").alias("winner"))
        .where(F.col("legacy_ids") >= 2)
        .select("profile_id", F.col("legacy_ids").cast("bigint"), F.col("winner").cast("bigint"))
    )


def resolved_map(matched: DataFrame) -> DataFrame:
    """Per matched profile: the legacy id whose values take precedence and how many others it overrides."""
    return matched.groupBy("profile_id").agg(
        F.max("legacy_id").cast("bigint").alias("legacy_id"),
        (F.count(F.lit(1)) - F.lit(1)).cast("bigint").alias("overridden"),
    )


def multi_targets(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """Legacy ids with two or more distinct non-null targets, and how many of those exist."""
    pairs = mapping_pairs(id_map).join(_existing(profiles, key), "profile_id", "left")
    return (
        pairs.groupBy("legacy_id")
        .agg(F.count(F.lit(1)).alias("targets"), F.count(F.col("_exists")).alias("matched_targets"))
        .where(F.col("targets") >= 2)
        .select("legacy_id", F.col("targets").cast("bigint"), F.col("matched_targets").cast("bigint"))
    )


def without_attributes(matched: DataFrame, attributes: DataFrame) -> DataFrame:
    """Matched mappings whose legacy id has no attribute row at all."""
    owners = attributes.select("legacy_id").where(F.col("legacy_id").isNotNull())
    return matched.join(owners, "legacy_id", "left_anti").select("legacy_id", "profile_id")


def orphans(id_map: DataFrame, attributes: DataFrame) -> DataFrame:
    """Legacy ids with attribute rows but no ID-map row, with their distinct row count.

    Rows are first collapsed per (legacy_id, seq) so a hot user's copies are
    spread over many tasks; the anti-join then drops mapped ids.
    """
    mapped = id_map.select("legacy_id").where(F.col("legacy_id").isNotNull())
    per_user = (
        attributes.where(F.col("legacy_id").isNotNull())
        .select("legacy_id", "seq")
        .distinct()
        .groupBy("legacy_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("attribute_rows"))
    )
    return per_user.join(mapped, "legacy_id", "left_anti")


def normalised_id(c) -> F.Column:
    """Text with surrounding Unicode white space removed and lower-cased."""
    return F.lower(stripped(c))


def recoverable(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """Distinct map rows that miss exactly, but equal exactly one key after trimming and lower-casing.

    Both sides are normalised; a normalised form shared by two keys is
    ambiguous and not offered as a fix.
    """
    rows = id_map.select("legacy_id", "profile_id").where(F.col("profile_id").isNotNull()).distinct()
    missed = rows.join(_existing(profiles, key).select("profile_id"), "profile_id", "left_anti")
    keys = profiles.select(F.col(key).alias("userid"), normalised_id(key).alias("_norm"))
    candidates = missed.withColumn("_norm", normalised_id("profile_id")).join(keys, "_norm")
    return (
        candidates.groupBy("legacy_id", "profile_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("userid").alias("userid"))
        .where(F.col("_n") == 1)
        .select("legacy_id", "profile_id", "userid")
    )


@pandas_udf(StringType())
def folded(s: pd.Series) -> pd.Series:
    """Surrounding white space stripped and Unicode case folding applied (accents kept)."""
    return s.str.strip().str.casefold()


def username_drift(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """Matched mappings whose legacy and profile user names differ beyond case and surrounding blanks.

    Case folding needs Python's full Unicode rules, so it runs as an
    Arrow-batched pandas UDF over the (small) name columns only.
    """
    matched = matched_mappings(id_map, profiles, key)
    names = (
        id_map.select("legacy_id", "profile_id", F.col("username").alias("legacy_username"))
        .where(F.col("legacy_username").isNotNull())
        .distinct()
        .join(matched, ["legacy_id", "profile_id"], "left_semi")
    )
    stored = profiles.select(F.col(key).alias("profile_id"), F.col("username").alias("profile_username")).where(
        F.col("profile_username").isNotNull()
    )
    return (
        names.join(stored, "profile_id")
        .where(folded(F.col("legacy_username")) != folded(F.col("profile_username")))
        .select("legacy_id", "profile_id", "legacy_username", "profile_username")
    )


def id_map_counts(rows: DataFrame) -> DataFrame:
    """One row: distinct map rows and how many have a null target."""
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("map_rows"),
        count_where(F.col("profile_id").isNull()).cast("bigint").alias("null_targets"),
    )
