"""Profiling the legacy attribute history and the ID map before migrating.

Unless a report says otherwise it counts distinct attribute rows: repeated
deliveries share a ``seq`` and are counted once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavshift.functions.columns import count_where, latest, latest_non_null, utc_day, whole_seconds_between
from eavshift.operators.decode import decode, dictionary, undecodable
from eavshift.operators.sequence import next_order, prior_max

ROW = ("legacy_id", "fieldid", "value", "seq", "changed_at")


def unique_rows(attributes: DataFrame, columns=ROW) -> DataFrame:
    """One row per ``seq`` (copies share it), with the requested columns."""
    return attributes.select(*columns).dropDuplicates(["seq"])


def decoded_rows(attributes: DataFrame, fields: DataFrame, columns=ROW) -> DataFrame:
    """Distinct rows whose field id is in the dictionary, with their attribute name."""
    return decode(unique_rows(attributes, columns), fields)


def attribute_names(fields: DataFrame) -> DataFrame:
    return fields.select("attribute").distinct()


def duplicates(attributes: DataFrame) -> DataFrame:
    """Rows stored two or more times (equal in all five columns), with their number of copies."""
    return (
        attributes.groupBy(*ROW).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        .select(*ROW, F.col("copies").cast("bigint"))
    )


def fill_rates(attributes: DataFrame, fields: DataFrame) -> DataFrame:
    """Per attribute name (all of them, zeros included): rows, null values and users with a value."""
    flagged = attributes.withColumn("_has_value", F.col("value").isNotNull())
    rows = decoded_rows(flagged, fields, ("legacy_id", "fieldid", "seq", "_has_value"))
    has_value = F.col("_has_value")
    per_name = rows.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("rows_total"),
        count_where(~has_value).alias("null_values"),
        F.count_distinct(F.when(has_value, F.col("legacy_id"))).alias("users"),
    )
    return attribute_names(fields).join(per_name, "attribute", "left").select(
        "attribute",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_total", "null_values", "users")],
    )


def value_lengths(attributes: DataFrame, fields: DataFrame) -> DataFrame:
    """Per attribute name with a value: values, longest and mean length in code points, blank values."""
    rows = decoded_rows(attributes, fields).where(F.col("value").isNotNull())
    length = F.char_length(F.col("value"))
    blank = F.col("value").rlike(r"(?U)^\s*$")
    return rows.groupBy("attribute").agg(
        F.count(F.lit(1)).cast("bigint").alias("values"),
        F.max(length).cast("bigint").alias("max_chars"),
        F.avg(length).cast("double").alias("mean_chars"),
        count_where(blank).cast("bigint").alias("empty_values"),
    )


def top_values(attributes: DataFrame, fields: DataFrame, k: int = 5) -> DataFrame:
    """Per attribute name, the ``k`` values with the most rows, ties by value in binary order.

    The rank filter lets Spark cut each group to ``k`` rows per task before
    the shuffle (a partial window group limit), so a name with many distinct
    values never lands whole in one task.
    """
    counts = (
        decoded_rows(attributes, fields).where(F.col("value").isNotNull())
        .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("attribute").orderBy(F.col("rows").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("attribute", F.col("rank").cast("int"), "value", F.col("rows").cast("bigint"))
    )


def late_rows(attributes: DataFrame) -> DataFrame:
    """Rows stamped earlier than some row of the same user with a smaller seq."""
    rows = unique_rows(attributes.where(F.col("legacy_id").isNotNull()), ("legacy_id", "seq", "changed_at"))
    scanned = prior_max(rows, ["legacy_id"], "seq", "changed_at", "prior_max")
    return scanned.where(F.col("changed_at") < F.col("prior_max")).select(
        "legacy_id", "seq", "changed_at", "prior_max",
        whole_seconds_between("prior_max", "changed_at").alias("lag_seconds"),
    )


def daily_changes(attributes: DataFrame, fields: DataFrame) -> DataFrame:
    """Changes and distinct users per UTC day and attribute name (null for undecodable ids)."""
    rows = unique_rows(attributes).join(dictionary(fields), "fieldid", "left")
    return rows.groupBy(utc_day("changed_at").alias("day"), "attribute").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count_distinct("legacy_id").cast("bigint").alias("users"),
    )


def current_values(attributes: DataFrame, fields: DataFrame) -> DataFrame:
    """Per (legacy_id, attribute): the non-null value with the highest seq, its seq and time."""
    rows = decode(
        attributes.where(F.col("legacy_id").isNotNull() & F.col("value").isNotNull()).select(*ROW), fields
    )
    best = latest(F.struct("value", "seq", "changed_at"), ["seq"])
    return rows.groupBy("legacy_id", "attribute").agg(best.alias("b")).select(
        "legacy_id", "attribute", "b.value", "b.seq", "b.changed_at"
    )


def wide_export(attributes: DataFrame, fields: DataFrame, names: list[str]) -> DataFrame:
    """One row per legacy user with a column per attribute name holding its latest non-null value."""
    rows = decode(attributes.where(F.col("legacy_id").isNotNull()).select("legacy_id", "fieldid", "value", "seq"),
                  fields)
    per_name = rows.groupBy("legacy_id", "attribute").agg(
        latest_non_null("value", ["seq"]).alias("value"), F.max("seq").alias("_any")
    )
    return per_name.groupBy("legacy_id").agg(
        *[F.max(F.when(F.col("attribute") == F.lit(n), F.col("value"))).alias(n) for n in names]
    )


def value_history(attributes: DataFrame, fields: DataFrame) -> DataFrame:
    """Every decoded row of each (legacy_id, attribute) with the seq of the next one."""
    rows = decoded_rows(attributes.where(F.col("legacy_id").isNotNull()), fields)
    scanned = next_order(rows.select("legacy_id", "attribute", "seq", "value", "changed_at"),
                         ["legacy_id", "attribute"], "seq", "next_seq")
    return scanned.select(
        "legacy_id", "attribute", "seq", "value", "changed_at", "next_seq",
        F.col("next_seq").isNull().alias("is_current"),
    )


def unknown_summary(attributes: DataFrame, fields: DataFrame) -> DataFrame:
    """Per null or unknown field id: rows, users, null values, first and last change."""
    rows = unique_rows(undecodable(attributes, fields))
    return rows.groupBy("fieldid").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("legacy_id").cast("bigint").alias("users"),
        count_where(F.col("value").isNull()).cast("bigint").alias("null_values"),
        F.min("changed_at").alias("first_seen"),
        F.max("changed_at").alias("last_seen"),
    )


def top_users(attributes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` legacy users with the most distinct rows and their share of all distinct rows.

    The ordering and limit plan as a top-k that keeps ``k`` rows per task.
    """
    per_user = (
        unique_rows(attributes, ("legacy_id", "seq"))
        .groupBy("legacy_id").agg(F.count(F.lit(1)).alias("attribute_rows"))
    )
    total = per_user.agg(F.sum("attribute_rows")).first()[0] or 0
    top = per_user.where(F.col("legacy_id").isNotNull()).orderBy(
        F.col("attribute_rows").desc(), F.col("legacy_id").asc()
    ).limit(k)
    share = F.col("attribute_rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    w = Window.orderBy(F.col("attribute_rows").desc(), F.col("legacy_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "legacy_id",
        F.col("attribute_rows").cast("bigint"),
        share.cast("double").alias("share"),
    )


def fold_case(s: pd.Series) -> pd.Series:
    """Strip surrounding white space and apply Unicode case folding."""
    return s.str.strip().str.casefold()
