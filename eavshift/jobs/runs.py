"""Jobs that write snapshots and ledger rows, and the progress and audit reports.

Writing jobs take ``out``, the folder to write under; by default each call
takes a fresh folder under the session's shared checkpoint folder, so a call
never writes over its inputs or an earlier call's output. The ledger of
earlier runs is the ``resume_marks`` table of the input folder; rows this run
appends go to its own ledger folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.operators import audit as A
from eavshift.operators.progress import key_range_batches, latest_per_job, ledger_anomalies as anomalies, progress_by_batch, skip_first
from eavshift.operators.replay import matches_up_to, replay_writes
from eavshift.operators.reshape import records_of_both_modes
from eavshift.operators.quality import decoded_rows, unique_rows
from eavshift.operators.resolve import in_small_parts, matched_mappings
from eavshift.plans import runs as R
from eavshift.plans.backfill import plan_backfill
from eavshift.sources.store import ProgressLedger, write_snapshot
from eavshift.sources.tables import load_inputs
from eavshift.workspace import new_run_folder


def run_profile_migration(spark: SparkSession, folder: str, job: str = "profiles_backfill",
                          on_unknown: str = "fail", out: str | None = None,
                          ledger_path: str | None = None) -> DataFrame:
    """The entry point: validate, merge above the job's resume point, write the new whole table,
    its audit and then the ledger row. Returns the new table read back from its snapshot."""
    out = out or new_run_folder(spark, "run_profile_migration")
    return R.run_migration(load_inputs(spark, folder), out, job, on_unknown, ledger_path).table


def upsert_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole profile table with the rewritten records applied by key, as a new snapshot."""
    return R.upsert_snapshot(load_inputs(spark, folder), out or new_run_folder(spark, "upsert_snapshot"))


def keyed_store_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The keyed store's contents after writing only the rewritten records into it."""
    return R.keyed_store_upsert(load_inputs(spark, folder), out or new_run_folder(spark, "keyed_store_upsert"))


def resume_backfill(spark: SparkSession, folder: str, job: str = "profiles_merge", out: str | None = None,
                    ledger_path: str | None = None) -> DataFrame:
    """The records of mappings above the job's recorded high key; writes them, then a ledger row."""
    out = out or new_run_folder(spark, "resume_backfill")
    return R.resume(load_inputs(spark, folder), out, job, ledger_path).table


def backfill_dry_run(spark: SparkSession, folder: str, job: str = "profiles_merge_dryrun",
                     out: str | None = None, ledger_path: str | None = None) -> DataFrame:
    """What a resumed merge would rewrite; writes no records, only the set-aside rows and a ledger
    row without a snapshot."""
    out = out or new_run_folder(spark, "backfill_dry_run")
    return R.resume(load_inputs(spark, folder), out, job, ledger_path, dry_run=True).table


def batched_backfill(spark: SparkSession, folder: str, width: int = 1_000_000_000, out: str | None = None,
                     ledger_path: str | None = None) -> DataFrame:
    """The final table of a merge run in ascending legacy-id batches of ``width``."""
    out = out or new_run_folder(spark, "batched_backfill")
    return R.batched(load_inputs(spark, folder), out, width, ledger_path=ledger_path)


def batch_plan(spark: SparkSession, folder: str, batches: int = 10) -> DataFrame:
    """Legacy-id ranges holding about equal numbers of distinct attribute rows, to size batched runs."""
    rows = unique_rows(load_inputs(spark, folder).attributes, ("legacy_id", "seq"))
    return key_range_batches(rows, "legacy_id", batches)


def progress_ledger(spark: SparkSession, folder: str, width: int = 100, out: str | None = None,
                    ledger_path: str | None = None) -> DataFrame:
    """Per batch of ``width`` legacy ids: high key, mapped rows, matches and running matches.

    The report is written first; then each batch gets a row in the ledger.
    """
    inputs = load_inputs(spark, folder)
    out = out or new_run_folder(spark, "progress_ledger")
    report = write_snapshot(progress_by_batch(inputs.id_map, inputs.profiles, width), f"{out}/progress")
    ProgressLedger(spark, ledger_path or f"{out}/ledger").append_batches("progress", report, f"{out}/progress")
    return report


def latest_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's latest recorded batch: its resume point and the snapshot to trust."""
    return latest_per_job(load_inputs(spark, folder).marks)


def ledger_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: retried commits, gaps, non-growing high keys and batches without snapshot."""
    return anomalies(load_inputs(spark, folder).marks)


def offset_scan(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """ID-map rows after the first ``n`` in (legacy_id, profile_id, username) order, nulls first."""
    rows = load_inputs(spark, folder).id_map.select("legacy_id", "profile_id", "username")
    order = [F.col("legacy_id").asc_nulls_first(), F.col("profile_id").asc_nulls_first(),
             F.col("username").asc_nulls_first()]
    return skip_first(rows, order, n)


def migration_audit(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Per matched mapping: attribute rows found, rows decoded and whether the profile is rewritten.

    Written as ``{snapshot}.audit`` next to the snapshot it explains (a fresh run
    folder when none is given) and returned as read back.
    """
    inputs = load_inputs(spark, folder)
    matched = matched_mappings(inputs.id_map, inputs.profiles)
    path = f"{snapshot or new_run_folder(spark, 'migration_audit') + '/snapshot'}.audit"
    A.mapping_audit(matched, A.rows_per_user(inputs.attributes, inputs.fields)).write.mode(
        "errorifexists").parquet(path)
    return spark.read.parquet(path)


def migration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of run totals: mappings, matches, attribute rows decoded or rejected, rewrites."""
    inputs = load_inputs(spark, folder)
    id_map = in_small_parts(inputs.id_map.select("legacy_id", "profile_id", "username"), "legacy_id", "profile_id")
    rows = id_map.distinct()
    matched = matched_mappings(id_map, inputs.profiles)
    attributes = in_small_parts(inputs.attributes.select("legacy_id", "fieldid", "seq"), "legacy_id", "seq")
    per_user = A.rows_per_user(attributes, inputs.fields).join(matched.select("legacy_id"), "legacy_id", "left_semi")
    audit = A.mapping_audit(matched, per_user)
    metrics = [
        ("map_rows", rows.agg(F.count(F.lit(1)))),
        ("null_targets", rows.agg(F.count(F.when(F.col("profile_id").isNull(), 1)))),
        ("matched", matched.agg(F.count(F.lit(1)))),
        ("matched_profiles", matched.agg(F.count_distinct("profile_id"))),
        ("attribute_rows", per_user.agg(F.sum("attribute_rows"))),
        ("decoded_rows", per_user.agg(F.sum("decoded_rows"))),
        ("rejected_rows", per_user.agg(F.sum(F.col("attribute_rows") - F.col("decoded_rows")))),
        ("rewritten", audit.where(F.col("written")).agg(F.count_distinct("profile_id"))),
        ("profiles", inputs.profiles.agg(F.count(F.lit(1)))),
    ]
    return A.one_row(metrics)


def profiles_not_rewritten(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles the backfill leaves untouched, with the reason."""
    inputs = load_inputs(spark, folder)
    matched = matched_mappings(inputs.id_map, inputs.profiles)
    return A.not_rewritten(inputs.profiles, matched, A.rows_per_user(inputs.attributes, inputs.fields))


def _both_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Each rewritten profile as stored and as either mode writes it, unknown field ids set aside."""
    inputs = load_inputs(spark, folder)
    return records_of_both_modes(plan_backfill(inputs, "merge", "quarantine").state, inputs.profiles)


def backfill_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: every column value the merge would change, old and new, as text."""
    inputs = load_inputs(spark, folder)
    return A.column_diff(plan_backfill(inputs, "merge", "quarantine").records, inputs.profiles)


def column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode and column: records that change it, fill it or erase it."""
    return A.change_counts(_both_modes(spark, folder))


def mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose last-row and merge records differ, with the differing column names."""
    return A.mode_differences(_both_modes(spark, folder))


def value_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per rewritten profile and routed name, the legacy id and seq whose value the merge writes."""
    return A.value_sources(plan_backfill(load_inputs(spark, folder), "merge", "quarantine").state)


def unrouted_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per decoded name that fills no profile column: matched rows the backfill drops, and profiles touched."""
    inputs = load_inputs(spark, folder)
    matched = matched_mappings(inputs.id_map, inputs.profiles)
    flagged = inputs.attributes.withColumn("_has_value", F.col("value").isNotNull())
    decoded = decoded_rows(flagged, inputs.fields, ("legacy_id", "fieldid", "seq", "_has_value"))
    return A.unrouted_names(decoded, matched)


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per rewritten profile: filled columns before and after, gained and lost."""
    inputs = load_inputs(spark, folder)
    return A.completeness(plan_backfill(inputs, "merge", "quarantine").records, inputs.profiles)


def review_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 7) -> DataFrame:
    """A uniform random sample of ``n`` rewritten records (all of them when fewer).

    Each record gets a pseudo-random priority from a hash of its key and the
    seed; the ``n`` lowest priorities are kept with a top-k, which keeps only
    ``n`` rows per task before one small final merge.
    """
    inputs = load_inputs(spark, folder)
    records = plan_backfill(inputs, "merge", "quarantine").records
    priority = F.xxhash64(F.col("userid"), F.lit(seed))
    return records.withColumn("_p", priority).orderBy("_p", "userid").limit(n).drop("_p")


# Replays of the original job ------------------------------------------------------------------------


def replay_original_writes(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles the original per-row writes leave behind, walked in storage order.

    Each matched ID-map row writes one whole record per attribute row of its
    legacy user; the walk stops at the first undecodable row, keeping the
    records written before it. Returns the records of the profiles written.
    """
    inputs = load_inputs(spark, folder)
    return replay_writes(inputs.id_map, inputs.attributes, inputs.profiles, inputs.fields).records


def resume_by_match_counter(spark: SparkSession, folder: str, job: str = "profiles_merge",
                             counter: int | None = None) -> DataFrame:
    """The original resume: skip ``counter`` ID-map rows in storage order, then replay the rest.

    The counter counts matches, not rows, so it lags behind after any unmatched
    row and the resumed walk repeats work. Without an explicit ``counter`` it is
    the one that ``job`` saved or, if it saved none, the number of matched
    ID-map rows up to its recorded high key.
    """
    inputs = load_inputs(spark, folder)
    if counter is None:
        saved = inputs.counters.where(F.col("job") == F.lit(job)).select("matches").first()
        counter = saved["matches"] if saved else None
    if counter is None:
        high = inputs.marks.where(F.col("job") == F.lit(job)).agg(F.max("high_key")).first()[0]
        counter = matches_up_to(inputs.id_map, inputs.profiles, high)
    return replay_writes(inputs.id_map, inputs.attributes, inputs.profiles, inputs.fields,
                         skip=counter).records
