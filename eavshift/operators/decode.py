"""Decoding numeric field ids through the field dictionary, and rejecting the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



class UnknownFieldError(RuntimeError):
    """Attribute rows of matched users carry a null field id or one not in the dictionary."""


def dictionary(fields: DataFrame) -> DataFrame:
    """(fieldid, attribute), small enough for Spark to broadcast by itself."""
    return fields.select("fieldid", "attribute").where(F.col("fieldid").isNotNull())


def decode(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Rows whose field id is in the dictionary, with its ``attribute`` name added.

    A broadcast hash join against the small dictionary: no shuffle of ``rows``.
    """
    return rows.join(dictionary(fields), "fieldid", "inner")


def undecodable(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Rows whose field id is null or absent from the dictionary (an anti-join keeps null keys)."""
    return rows.join(dictionary(fields), "fieldid", "left_anti")


def with_rejection_reason(attributes: DataFrame, fields: DataFrame) -> DataFrame:
    """Distinct rows that cannot be migrated, each with the first check it fails."""
    rows = attributes.select("legacy_id", "fieldid", "value", "seq")
    known = dictionary(fields).select("fieldid", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("legacy_id").isNull(), F.lit("null_legacy_id"))
        .when(F.col("fieldid").isNull(), F.lit("null_fieldid"))
        .when(F.col("_known").isNull(), F.lit("unknown_fieldid"))
    )
    return (
        rows.join(known, "fieldid", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("legacy_id", "fieldid", "value", "seq", "reason")
        .distinct()
    )


def decode_to_map(decoded: DataFrame) -> DataFrame:
    """Add ``entry``: a one-entry map from the attribute name to its value (null allowed)."""
    return decoded.withColumn("entry", F.create_map(F.col("attribute"), F.col("value")))


def map_lookup(entry: str, name: str):
    """The entry's value when its key equals ``name`` exactly, else null."""
    return F.try_element_at(F.col(entry), F.lit(name))
