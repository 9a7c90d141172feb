"""Streaming jobs: the change feed kept applied to the profile table, and feed monitors.

Each job has a *run* step that starts the streaming query (or queries) with its
position and state under a run folder, and a *view* step that reads the
current result back as a batch table. Calling the run step again with the same
run folder resumes where the last one stopped. The registered forms take a
folder of input tables, stream the attribute table (or the ID map) through a
fresh run folder until everything present is processed, and return the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.operators.reshape import merge_records, pivot_latest, profile_state
from eavshift.operators.resolve import matched_mappings
from eavshift.sources.tables import ATTRIBUTES, ID_MAP, MigrationInputs, load_inputs, table_path
from eavshift.spec import PROFILE_SPEC, MigrationSpec
from eavshift.streaming.feeds import (
    attribute_state_updates,
    hourly_change_counts,
    resolved_mappings,
    undecodable_rows,
)
from eavshift.streaming.sinks import append_table, changelog, read_changelog, run_available
from eavshift.streaming.sources import stream_parquet
from eavshift.workspace import new_run_folder

STATE_KEYS = ["legacy_id", "attribute"]


# Attribute state kept from the change feed ---------------------------------------------------------


def run_attribute_state(spark: SparkSession, source: str, fields: DataFrame, out: str,
                        files_per_batch: int | None = None, once: bool = True) -> None:
    """Keep per (legacy_id, attribute) state from the changes at ``source``; undecodable rows to a
    quarantine table. Two queries, each with its own checkpoint under ``out``."""
    changes = stream_parquet(spark, source, files_per_batch)
    run_available(changelog(attribute_state_updates(changes, fields), f"{out}/state"),
                  f"{out}/checkpoints/state", once)
    run_available(append_table(undecodable_rows(changes, fields), f"{out}/quarantine"),
                  f"{out}/checkpoints/quarantine", once)


def attribute_state_view(spark: SparkSession, out: str) -> DataFrame:
    """The current per (legacy_id, attribute) state kept by :func:`run_attribute_state`."""
    return read_changelog(spark, f"{out}/state", STATE_KEYS)


def merged_profiles_view(spark: SparkSession, out: str, inputs: MigrationInputs,
                         spec: MigrationSpec = PROFILE_SPEC) -> DataFrame:
    """The merge-mode record of every matched profile with at least one decoded change so far."""
    matched = matched_mappings(inputs.id_map, inputs.profiles, spec.key)
    pstate = profile_state(attribute_state_view(spark, out), matched)
    return merge_records(pivot_latest(pstate, spec.routed_names), inputs.profiles, spec)


def quarantined_view(spark: SparkSession, out: str, inputs: MigrationInputs | None = None) -> DataFrame:
    """Undecodable changes set aside so far; with ``inputs``, only those of matched legacy users."""
    rows = spark.read.parquet(f"{out}/quarantine")
    if inputs is None:
        return rows
    matched = matched_mappings(inputs.id_map, inputs.profiles).select("legacy_id")
    return rows.join(matched, "legacy_id", "left_semi")


def latest_values_view(spark: SparkSession, out: str, inputs: MigrationInputs) -> DataFrame:
    """Per (profile_id, attribute): the non-null value with the highest (legacy_id, seq) so far."""
    matched = matched_mappings(inputs.id_map, inputs.profiles)
    state = attribute_state_view(spark, out).where(F.col("value_seq").isNotNull())
    winner = F.max_by(F.struct("value", "legacy_id", F.col("value_seq").alias("seq")),
                      F.struct("legacy_id", "value_seq")).alias("w")
    return (
        state.join(matched, "legacy_id")
        .groupBy("profile_id", "attribute")
        .agg(winner)
        .select("profile_id", "attribute", "w.value", "w.legacy_id", "w.seq")
    )


def stream_merge_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the attribute table as a change stream in merge mode; return the rewritten profiles."""
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "stream_merge_backfill")
    run_attribute_state(spark, table_path(folder, ATTRIBUTES), inputs.fields, out)
    return merged_profiles_view(spark, out, inputs)


def stream_latest_attributes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current non-null value of every attribute name of every matched profile, from the stream."""
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "stream_latest_attributes")
    run_attribute_state(spark, table_path(folder, ATTRIBUTES), inputs.fields, out)
    return latest_values_view(spark, out, inputs)


# Feed monitors -----------------------------------------------------------------------------------


def run_change_counts(spark: SparkSession, source: str, out: str,
                      files_per_batch: int | None = None, once: bool = True) -> None:
    """Keep hourly counts of distinct changes from the changes at ``source``."""
    changes = stream_parquet(spark, source, files_per_batch)
    run_available(changelog(hourly_change_counts(changes), f"{out}/counts"), f"{out}/checkpoints/counts", once)


def change_counts_view(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/counts", ["window_start"]).select(
        "window_start", F.col("changes").cast("bigint"))


def stream_change_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct attribute changes per UTC hour of change time, late rows included."""
    out = out or new_run_folder(spark, "stream_change_counts")
    run_change_counts(spark, table_path(folder, ATTRIBUTES), out)
    return change_counts_view(spark, out)


def run_unknown_field_alerts(spark: SparkSession, source: str, fields: DataFrame, out: str,
                             files_per_batch: int | None = None, once: bool = True) -> None:
    """Append each distinct undecodable change at ``source`` to the quarantine table once."""
    changes = stream_parquet(spark, source, files_per_batch)
    run_available(append_table(undecodable_rows(changes, fields), f"{out}/quarantine"),
                  f"{out}/checkpoints/quarantine", once)


def stream_unknown_field_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every distinct change with a null or unknown field id, routed to a quarantine table."""
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "stream_unknown_field_alerts")
    run_unknown_field_alerts(spark, table_path(folder, ATTRIBUTES), inputs.fields, out)
    return quarantined_view(spark, out)


# ID-map feed ---------------------------------------------------------------------------------------


def run_resolve_ids(spark: SparkSession, source: str, profiles: DataFrame, out: str,
                    files_per_batch: int | None = None, once: bool = True) -> None:
    """Append each new ID-map pair at ``source`` whose profile exists to the resolved table once."""
    id_map = stream_parquet(spark, source, files_per_batch)
    run_available(append_table(resolved_mappings(id_map, profiles), f"{out}/resolved"),
                  f"{out}/checkpoints/resolved", once)


def resolved_view(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/resolved").select("legacy_id", "profile_id")


def stream_resolve_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ID map read as a stream: every distinct pair whose target profile exists, once."""
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "stream_resolve_ids")
    run_resolve_ids(spark, table_path(folder, ID_MAP), inputs.profiles, out)
    return resolved_view(spark, out)


# The same results stated in SQL over the whole tables, used to check the streams.

LATEST_VALUES_SQL = """
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON m.profile_id = p.userid
), decoded AS (
  SELECT DISTINCT a.legacy_id, f.attribute, a.value, a.seq
  FROM profile_attributes a JOIN profile_fields f ON a.fieldid = f.fieldid
  WHERE a.value IS NOT NULL
)
SELECT profile_id, attribute, value, legacy_id, seq FROM (
  SELECT m.profile_id, d.attribute, d.value, d.legacy_id, d.seq,
         row_number() OVER (PARTITION BY m.profile_id, d.attribute ORDER BY d.legacy_id DESC, d.seq DESC) AS rn
  FROM matched m JOIN decoded d ON m.legacy_id = d.legacy_id
) WHERE rn = 1
"""

HOURLY_CHANGES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start, count(DISTINCT seq) AS changes
FROM profile_attributes GROUP BY 1
"""

UNDECODABLE_CHANGES_SQL = """
SELECT DISTINCT a.legacy_id, a.fieldid, a.value, a.seq,
       CASE WHEN a.fieldid IS NULL THEN 'null_fieldid' ELSE 'unknown_fieldid' END AS reason
FROM profile_attributes a
WHERE a.fieldid IS NULL OR a.fieldid NOT IN (SELECT fieldid FROM profile_fields)
"""
