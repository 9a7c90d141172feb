"""Replaying the original job's per-row writes in storage order.

The original job walked the ID map and each legacy user's attribute rows in
whatever order the database returned them, wrote one whole record per
attribute row, and died on the first row whose field id it could not decode,
keeping what it had written so far. Storage order stands in for that
unspecified order here: files by path, rows by their index within the file.

Positions come from per-file row counts (one row per file), so numbering the
rows needs neither a global sort nor a single-partition pass. The replay never
materialises the writes: each legacy user's last attribute row and each
profile's last mapping row are found by aggregates combined before the
shuffle, and only the crash point, one row, reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavshift.operators.decode import dictionary
from eavshift.operators.reshape import last_row_records
from eavshift.spec import PROFILE_SPEC, MigrationSpec


def storage_position(df: DataFrame, name: str = "_pos") -> DataFrame:
    """``df`` with each row's 0-based position in storage order (files by path, then row index).

    Must be applied to a table as read, before any filter, so that every stored
    row is counted.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        rows.join(starts, "_file")
        .withColumn(name, (F.col("_start") + F.col("_row")).cast("bigint"))
        .drop("_file", "_row", "_start")
    )


@dataclass(frozen=True)
class Replay:
    records: DataFrame      # the records the replayed writes leave behind, the spec's columns
    crash: tuple | None     # (mapping position, attribute position, legacy_id) of the row that stops it


def replay_writes(id_map: DataFrame, attributes: DataFrame, profiles: DataFrame, fields: DataFrame,
                  skip: int = 0, spec: MigrationSpec = PROFILE_SPEC) -> Replay:
    """Replay the per-row writes over ID-map rows from storage position ``skip`` on.

    ``id_map`` and ``attributes`` must be the tables as read, so their storage
    positions are exact. Every copy of a mapping row is walked again, as the
    original did; copies write the same records, so only the last counts.
    """
    targets = profiles.select(F.col(spec.key).alias("profile_id"))
    mappings = (
        storage_position(id_map.select("legacy_id", "profile_id"), "_mpos")
        .where((F.col("_mpos") >= F.lit(skip)) & F.col("legacy_id").isNotNull())
        .join(targets, "profile_id", "left_semi")
    )
    known = dictionary(fields).select("fieldid", "attribute")
    attrs = (
        storage_position(attributes.select("legacy_id", "fieldid", "value"), "_apos")
        .where(F.col("legacy_id").isNotNull())
        .join(known, "fieldid", "left")
    )
    bad = F.col("attribute").isNull()

    # The crash: the first undecodable row in walking order (mapping position, attribute position).
    first_bad = attrs.where(bad).groupBy("legacy_id").agg(F.min("_apos").alias("_bad_apos"))
    first_map = mappings.groupBy("legacy_id").agg(F.min("_mpos").alias("_mpos"))
    crash_row = (
        first_map.join(first_bad, "legacy_id")
        .agg(F.min(F.struct("_mpos", "_bad_apos", "legacy_id")).alias("c"))
        .first()["c"]
    )
    crash = tuple(crash_row) if crash_row is not None else None

    # Each legacy user's last attribute row, in storage order, among the rows walked before the crash.
    last_attr = F.max_by(F.struct("attribute", "value", "_apos"), F.col("_apos")).alias("w")
    full = attrs.groupBy("legacy_id").agg(last_attr)
    if crash is None:
        walked = mappings
    else:
        c_mpos, c_apos, c_id = crash
        walked = mappings.where(F.col("_mpos") <= F.lit(c_mpos))
        partial = (
            attrs.where((F.col("legacy_id") == F.lit(c_id)) & (F.col("_apos") < F.lit(c_apos)))
            .groupBy("legacy_id").agg(last_attr)
        )
        # the crashing mapping row wrote only the rows before the bad one
        full = full.join(F.broadcast(partial.select("legacy_id", F.col("w").alias("_pw"))), "legacy_id", "left")
        full = full.select("legacy_id", F.when(F.col("legacy_id") == F.lit(c_id), F.col("_pw"))
                           .otherwise(F.col("w")).alias("w"))

    per_pair = walked.groupBy("legacy_id", "profile_id").agg(F.max("_mpos").alias("_mpos"))
    writes = per_pair.join(full.where(F.col("w").isNotNull()), "legacy_id")
    last = (
        writes.groupBy("profile_id")
        .agg(F.max_by(F.col("w"), F.col("_mpos")).alias("w"))
        .select("profile_id", F.col("w.attribute").alias("attribute"), F.col("w.value").alias("value"))
    )
    return Replay(last_row_records(last, profiles, spec), crash)


def matches_up_to(id_map: DataFrame, profiles: DataFrame, high_key: int | None, key: str = "userid") -> int:
    """The original progress counter: matched ID-map rows (copies counted) with legacy_id up to ``high_key``."""
    if high_key is None:
        return 0
    targets = profiles.select(F.col(key).alias("profile_id"))
    return (
        id_map.where(F.col("legacy_id") <= F.lit(high_key))
        .join(targets, "profile_id", "left_semi")
        .count()
    )
