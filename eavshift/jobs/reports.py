"""Intake checks, ID-map reports and profiles of the legacy history, each reading ``folder``.

Checks that guard a write (``target_key_validation``,
``post_upsert_verification``) raise when they fail; the others return their
report. Writing reports take ``out``; by default each call takes a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.operators import approx as AP
from eavshift.operators import mapping as M
from eavshift.operators import quality as Q
from eavshift.operators.conflicts import conflicting_values, title_conflicts
from eavshift.operators.decode import with_rejection_reason
from eavshift.operators.decode import decode
from eavshift.operators.graph import mapping_clusters as clusters
from eavshift.operators.resolve import lookup_attributes, lookup_profile, matched_mappings
from eavshift.operators.upsert import upsert_by_key
from eavshift.operators.validate import compare_tables, id_map_checks, require_zero, target_key_report
from eavshift.plans.backfill import plan_backfill
from eavshift.sources.profiles import scan_profiles
from eavshift.sources.tables import PROFILES, load_inputs, read_table, table_path
from eavshift.spec import LEGACY_ATTRIBUTES
from eavshift.workspace import new_run_folder, shared_root


# Sources and lookups -------------------------------------------------------------------------


def profile_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The profile store bound by name and type to the 20-column record; a mismatch raises."""
    return scan_profiles(spark, table_path(folder, PROFILES))


def profile_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of stored profiles."""
    return read_table(spark, folder, PROFILES).agg(F.count(F.lit(1)).cast("bigint").alias("profiles"))


def profile_lookup(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The stored profile whose userid equals ``key`` exactly.

    Without a key, the smallest stored userid is looked up (one scalar
    aggregate), which makes a quick read check of the store.
    """
    profiles = profile_scan(spark, folder)
    if key is None:
        key = profiles.agg(F.min("userid")).first()[0]
    return lookup_profile(profiles, key)


def attribute_lookup(spark: SparkSession, folder: str, legacy_id: int = 1007) -> DataFrame:
    """Every stored attribute row of one legacy user, copies included."""
    return lookup_attributes(load_inputs(spark, folder).attributes, legacy_id)


# Validation ----------------------------------------------------------------------------------


def quarantine_bad_attributes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct attribute rows that cannot be migrated, with the first failed check; written as a table."""
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "quarantine_bad_attributes")
    rejected = with_rejection_reason(inputs.attributes, inputs.fields)
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def id_map_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Six ID-map checks, each with the number of failing rows."""
    inputs = load_inputs(spark, folder)
    return id_map_checks(inputs.id_map, inputs.profiles)


def target_key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, null keys, repeated keys and rows missing a required column; raises on a broken key."""
    report = target_key_report(load_inputs(spark, folder).profiles).cache()
    return require_zero(report, ["null_keys", "repeated_keys"], "profile key check")


def post_upsert_verification(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compare the table before and after the upsert snapshot; raises when a check fails."""
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "post_upsert_verification")
    records = plan_backfill(inputs, "merge", "quarantine").records
    records.write.mode("errorifexists").parquet(f"{out}/records")
    rewritten = spark.read.parquet(f"{out}/records")
    upsert_by_key(inputs.profiles, rewritten).write.mode("errorifexists").parquet(f"{out}/snapshot")
    after = spark.read.parquet(f"{out}/snapshot")
    report = compare_tables(inputs.profiles, after, rewritten).cache()
    return require_zero(report, ["keys_lost", "keys_added", "carried_changed", "untouched_changed"],
                        "post-upsert verification")


# ID-map reports ------------------------------------------------------------------------------


def unmatched_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ID-map rows that reach no profile, with the reason."""
    inputs = load_inputs(spark, folder)
    return M.unmatched_rows(inputs.id_map, inputs.profiles)


def shared_profile_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles matched from several legacy ids, with the winner."""
    inputs = load_inputs(spark, folder)
    return M.shared_targets(matched_mappings(inputs.id_map, inputs.profiles))


def multi_target_legacy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy ids mapped to several profile ids."""
    inputs = load_inputs(spark, folder)
    return M.multi_targets(inputs.id_map, inputs.profiles)


def users_without_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Matched mappings whose legacy user has no attribute row."""
    inputs = load_inputs(spark, folder)
    return M.without_attributes(matched_mappings(inputs.id_map, inputs.profiles), inputs.attributes)


def orphan_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy users with attribute rows but no ID-map row."""
    inputs = load_inputs(spark, folder)
    return M.orphans(inputs.id_map, inputs.attributes)


def recoverable_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """ID-map rows that miss only through case or surrounding blanks, with the key they would match."""
    inputs = load_inputs(spark, folder)
    return M.recoverable(inputs.id_map, inputs.profiles)


def username_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Matched users whose legacy and profile user names differ beyond case and blanks."""
    inputs = load_inputs(spark, folder)
    return M.username_drift(inputs.id_map, inputs.profiles)


def resolved_id_map(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per matched profile the winning legacy id and how many it overrides; written as a table."""
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "resolved_id_map")
    M.resolved_map(matched_mappings(inputs.id_map, inputs.profiles)).write.mode("errorifexists").parquet(
        f"{out}/resolved_id_map")
    return spark.read.parquet(f"{out}/resolved_id_map")


def mapping_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of legacy ids and profile ids linked through the ID map."""
    shared_root(spark)
    inputs = load_inputs(spark, folder)
    return clusters(inputs.id_map, inputs.profiles)


# Profiles of the legacy history ----------------------------------------------------------------


def duplicate_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute rows stored more than once, with their number of copies."""
    return Q.duplicates(load_inputs(spark, folder).attributes)


def dedupe_attributes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The attribute table with repeated deliveries removed, written as a new table."""
    out = out or new_run_folder(spark, "dedupe_attributes")
    rows = load_inputs(spark, folder).attributes.select(*Q.ROW).distinct()
    rows.write.mode("errorifexists").parquet(f"{out}/attributes")
    return spark.read.parquet(f"{out}/attributes")


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute name: rows, null values and legacy users with a value."""
    inputs = load_inputs(spark, folder)
    return Q.fill_rates(inputs.attributes, inputs.fields)


def value_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute name: non-null values, longest and mean length, blank values."""
    inputs = load_inputs(spark, folder)
    return Q.value_lengths(inputs.attributes, inputs.fields)


def top_values_per_field(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per attribute name, the ``k`` most frequent values."""
    inputs = load_inputs(spark, folder)
    return Q.top_values(inputs.attributes, inputs.fields, k)


def conflicting_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile and attribute name where legacy rows disagree: distinct values and the kept one."""
    inputs = load_inputs(spark, folder)
    matched = matched_mappings(inputs.id_map, inputs.profiles)
    rows = inputs.attributes.select("legacy_id", "fieldid", "value", "seq").where(F.col("legacy_id").isNotNull())
    decoded = decode(rows, inputs.fields)  # copies do not change a maximum
    return conflicting_values(decoded, matched)


def title_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose two title field ids hold different latest values."""
    inputs = load_inputs(spark, folder)
    return title_conflicts(inputs.attributes, matched_mappings(inputs.id_map, inputs.profiles))


def top_attribute_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` legacy users with the most distinct attribute rows and their share."""
    return Q.top_users(load_inputs(spark, folder).attributes, k)


def late_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stamped earlier than a row of the same user with a smaller seq."""
    return Q.late_rows(load_inputs(spark, folder).attributes)


def daily_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and users per UTC day and attribute name."""
    inputs = load_inputs(spark, folder)
    return Q.daily_changes(inputs.attributes, inputs.fields)


def latest_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """The current non-null value of every attribute name of every legacy user."""
    inputs = load_inputs(spark, folder)
    return Q.current_values(inputs.attributes, inputs.fields)


def wide_legacy_export(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per legacy user with a column per attribute name."""
    inputs = load_inputs(spark, folder)
    names = list(LEGACY_ATTRIBUTES)
    return Q.wide_export(inputs.attributes, inputs.fields, names).select("legacy_id", *names)


def attribute_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded change with the seq of the next change of the same user and name."""
    inputs = load_inputs(spark, folder)
    return Q.value_history(inputs.attributes, inputs.fields)


def unknown_field_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per null or unknown field id: rows, users, null values, first and last change."""
    inputs = load_inputs(spark, folder)
    return Q.unknown_summary(inputs.attributes, inputs.fields)


# Approximate profiles ------------------------------------------------------------------------


def approx_field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute name, an estimate of the legacy users with a non-null value (1% RSD sketch; copies do not count)."""
    inputs = load_inputs(spark, folder)
    rows = decode(inputs.attributes.select("legacy_id", "fieldid", "value"), inputs.fields).select(
        "attribute", F.when(F.col("value").isNotNull(), F.col("legacy_id")).alias("_user")
    )
    est = AP.approx_distinct(rows, "attribute", "_user", "users_estimate")
    return Q.attribute_names(inputs.fields).join(est, "attribute", "left").select(
        "attribute", F.coalesce(F.col("users_estimate"), F.lit(0.0)).cast("double").alias("users_estimate")
    )


def approx_distinct_values_per_field(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute name with a value, an estimate of its distinct non-null values."""
    inputs = load_inputs(spark, folder)
    rows = decode(inputs.attributes.select("fieldid", "value").where(F.col("value").isNotNull()), inputs.fields)
    return AP.approx_distinct(rows, "attribute", "value", "distinct_estimate")


def approx_rows_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per legacy user at the 0.5, 0.9, 0.99 and 1.0 quantiles, from one percentile sketch."""
    attributes = load_inputs(spark, folder).attributes
    per_user = (
        Q.unique_rows(attributes.where(F.col("legacy_id").isNotNull()), ("legacy_id", "seq"))
        .groupBy("legacy_id").agg(F.count(F.lit(1)).alias("rows_per_user"))
    )
    return AP.approx_quantiles(per_user, "rows_per_user", [0.5, 0.9, 0.99, 1.0])


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute name, the values with at least about 1% of its non-null rows, approximately counted."""
    inputs = load_inputs(spark, folder)
    rows = Q.decoded_rows(inputs.attributes.where(F.col("value").isNotNull()), inputs.fields, ("fieldid", "value", "seq"))
    return AP.frequent_values(rows, "attribute", "value")
