"""Stateful operators over the attribute change feed and the ID-map feed.

Each takes a streaming DataFrame and returns one; the static tables they join
(the field dictionary, the stored profile keys) are read as batch tables, so
each micro-batch joins against them without shuffling the stream.

Every aggregate here is order-free, a maximum by (legacy_id, seq) or a count of
distinct keys, so the result does not depend on arrival order or batching, a
late row with a lower seq never replaces a higher one, and a repeated delivery
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.operators.decode import decode, dictionary
from eavshift.operators.reshape import attribute_state

ATTRIBUTE_ROW = ["legacy_id", "fieldid", "value", "seq"]


def attribute_state_updates(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Running per (legacy_id, attribute) state of the decoded changes (for update mode).

    The state is keyed by legacy user, not by profile, so it does not depend on
    the ID map: a mapping added later is served from the full history at once,
    and a legacy user mapped to several profiles is stored once.
    """
    rows = changes.select(*ATTRIBUTE_ROW).where(F.col("legacy_id").isNotNull())
    return attribute_state(decode(rows, fields))


def undecodable_rows(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Distinct changes whose field id is null or not in the dictionary, with the reason.

    Copies are dropped against the query's state, so a row delivered again in a
    later micro-batch, or after a restart, is not reported twice.
    """
    known = dictionary(fields).select("fieldid", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("fieldid").isNull(), F.lit("null_fieldid"))
        .when(F.col("_known").isNull(), F.lit("unknown_fieldid"))
    )
    return (
        changes.select(*ATTRIBUTE_ROW)
        .join(known, "fieldid", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .dropDuplicates(ATTRIBUTE_ROW)
        .select(*ATTRIBUTE_ROW, "reason")
    )


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    """Running count of distinct changes (by seq) per whole UTC hour of ``changed_at``.

    No watermark: a row counts however late it arrives, so the de-duplication
    state keeps every seq seen. On large feeds run it with the RocksDB state
    store provider, which keeps that state on local disk and in the checkpoint
    rather than in executor memory.
    """
    window_start = F.window("changed_at", "1 hour").start
    return (
        changes.select("seq", "changed_at")
        .dropDuplicates(["seq"])
        .groupBy(window_start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def resolved_mappings(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """New (legacy_id, profile_id) pairs whose target profile exists, each emitted once.

    The semi-join runs before de-duplication, so the state holds only matched
    pairs.
    """
    targets = profiles.select(F.col(key).alias("profile_id"))
    return (
        id_map.select("legacy_id", "profile_id")
        .where(F.col("legacy_id").isNotNull() & F.col("profile_id").isNotNull())
        .join(targets, "profile_id", "left_semi")
        .dropDuplicates(["legacy_id", "profile_id"])
        .select("legacy_id", "profile_id")
    )
