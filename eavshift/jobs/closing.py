"""Jobs around the end of a migration: what it would spoil, what to publish, and what to keep of the old system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.jobs.runs import upsert_snapshot, value_sources
from eavshift.operators.audit import value_sources as sources_of_values
from eavshift.operators.quality import unique_rows
from eavshift.operators.resolve import matched_mappings
from eavshift.operators.texttime import read_date, read_time
from eavshift.plans.backfill import plan_backfill
from eavshift.sources.store import write_snapshot
from eavshift.sources.tables import MigrationInputs, load_inputs
from eavshift.spec import PROFILE_SPEC
from eavshift.workspace import new_run_folder


def typed_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The migrated profile table with dates and times in place of text, written as a table of its own.

    ``unreadable`` names, ascending, the columns whose text could not be read
    and is null here; the verbatim table keeps it.
    """
    out = out or new_run_folder(spark, "typed_profiles")
    table = upsert_snapshot(spark, folder, out)
    read = {"birthdate": read_date("birthdate"), "creationdate": read_time("creationdate"), "lastupdated": read_time("lastupdated")}
    lost = [F.when(F.col(c).isNotNull() & read[c].isNull(), F.lit(c)) for c in sorted(read)]
    typed = table.select(
        *[read[c].alias(c) if c in read else F.col(c) for c in table.columns], F.array_compact(F.array(*lost)).alias("unreadable"))
    return write_snapshot(typed, f"{out}/typed")


def stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values that the merge would replace by another one from before the profile's last update."""
    inputs = load_inputs(spark, folder)
    stored = inputs.profiles.select(
        "userid", read_time("lastupdated").alias("lastupdated"), *[F.col(c).alias(f"_old_{c}") for c in PROFILE_SPEC.routes])
    columns = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("name"), F.col(f"_old_{c}").alias("old_value"))
        for c, name in PROFILE_SPEC.routes.items()])
    old = stored.where("lastupdated is not null").select("userid", "lastupdated", F.inline(columns)).where("old_value is not null")
    new = value_sources(spark, folder).withColumnRenamed("value", "new_value")
    differing = (
        old.join(new, (F.col("userid") == F.col("profile_id")) & (F.col("name") == F.col("attribute")))
        .where(F.col("old_value") != F.col("new_value"))
    )
    times = unique_rows(inputs.attributes, ("seq", "changed_at"))
    return differing.join(times, "seq").where(F.col("changed_at") < F.col("lastupdated")).select(
        "userid", "column_name", "old_value", "new_value", "changed_at", "lastupdated")


def legacy_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every distinct attribute row with what became of it; all that did not reach a profile is written to an archive.

    outcome is the first that applies of ``no_user``, ``no_profile``,
    ``unknown_field``, ``no_column``, ``null_value``, ``migrated`` (a profile
    gets the row's value) and ``superseded``.
    """
    inputs, out = load_inputs(spark, folder), out or new_run_folder(spark, "legacy_archive")
    names = inputs.fields.select("fieldid", "attribute")
    # what became of a row follows from its ids and whether it has a value, so its text is shuffled only once, for the result
    bare = inputs.attributes.withColumn("value", F.when(F.col("value").isNotNull(), F.lit("")))
    matched = matched_mappings(inputs.id_map, inputs.profiles)
    reached = bare.select("legacy_id", "seq").join(matched, "legacy_id", "left_semi").select("seq", F.lit(True).alias("_matched")).distinct()
    state = plan_backfill(MigrationInputs(inputs.id_map, bare, inputs.profiles, inputs.fields), "merge", "quarantine").state
    used = sources_of_values(state).select("seq", F.lit(True).alias("_used")).distinct()
    outcome = (
        F.when(F.col("legacy_id").isNull(), "no_user")
        .when(F.col("_matched").isNull(), "no_profile")
        .when(F.col("attribute").isNull(), "unknown_field")
        .when(~F.col("attribute").isin(list(PROFILE_SPEC.routed_names)), "no_column")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("_used"), "migrated")
        .otherwise("superseded")
    )
    told = (
        unique_rows(inputs.attributes).join(reached, "seq", "left").join(used, "seq", "left").join(names, "fieldid", "left")
        .select("legacy_id", "fieldid", "value", "seq", "changed_at", outcome.alias("outcome"))
    )
    told = write_snapshot(told, f"{out}/outcomes")
    write_snapshot(told.where("outcome <> 'migrated'"), f"{out}/archive")
    return told


def undo_migration(before: DataFrame, migrated: DataFrame, live: DataFrame, out: str | None = None) -> DataFrame:
    """``live`` with the migration from ``before`` to ``migrated`` undone, written as a new snapshot.

    A value that is still the migrated one (null equals null) becomes what it
    was before. Values changed since then stay, as do profiles added since;
    deleted profiles do not come back. Doing it twice changes nothing more.
    """
    key, columns = PROFILE_SPEC.key, [c for c in PROFILE_SPEC.columns if c != PROFILE_SPEC.key]
    both = migrated.select(key, F.struct(*columns).alias("_new")).join(before.select(key, F.struct(*columns).alias("_old")), key)
    undone = live.join(both, key, "left").select(*[
        F.col(c) if c == key else
        F.when(F.col("_new").isNotNull() & F.col(c).eqNullSafe(F.col(f"_new.{c}")), F.col(f"_old.{c}")).otherwise(F.col(c)).alias(c)
        for c in PROFILE_SPEC.columns])
    return write_snapshot(undone, f"{out or new_run_folder(live.sparkSession, 'undo_migration')}/undone")
