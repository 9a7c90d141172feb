"""Jobs that complete and tidy the profile table: missing profiles, duplicate ones, and one spelling per value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.functions.columns import stripped, typed_null
from eavshift.jobs.runs import upsert_snapshot
from eavshift.operators.decode import decode
from eavshift.operators.duplicates import merged_records, same_person
from eavshift.operators.mapping import normalised_id
from eavshift.operators.reshape import attribute_state, pivot_latest, profile_state
from eavshift.operators.resolve import matched_mappings
from eavshift.sources.store import write_snapshot
from eavshift.sources.tables import load_inputs
from eavshift.spec import PROFILE_SPEC
from eavshift.workspace import cleared, new_run_folder

UNIFIED = ("gender", "relationshipstatus", "title", "homecountry", "currentcountry", "location")


def create_missing_profiles(spark: SparkSession, folder: str, out: str | None = None, created: dt.datetime | None = None) -> DataFrame:
    """Profiles for the mapped legacy users who have none; the backfill itself never creates any.

    Ids are compared without surrounding white space and in lower case, so a
    mapping that misses its profile only by those gets no second one. A new
    profile takes the latest legacy values, as the backfill would, and the user
    name of the highest legacy id. ``created`` (UTC, by default now) becomes
    both its times; its terms are not accepted yet. Returns the new profiles,
    and writes a snapshot of the whole table that holds them too.
    """
    inputs, out = load_inputs(spark, folder), out or new_run_folder(spark, "create_missing_profiles")
    mapped = inputs.id_map.select("legacy_id", normalised_id("profile_id").alias("profile_id"), "username").where("profile_id <> ''")
    missing = mapped.join(inputs.profiles.select(normalised_id("userid").alias("profile_id")), "profile_id", "left_anti")
    # the first of a legacy id's names, then that of the highest legacy id with a name
    names = missing.groupBy("profile_id", "legacy_id").agg(F.min("username").alias("username")).groupBy("profile_id").agg(
        F.max_by("username", F.when(F.col("username").isNotNull(), F.struct("legacy_id"))).alias("username"))
    rows = decode(inputs.attributes.select("legacy_id", "fieldid", "value", "seq"), inputs.fields)
    pairs = missing.select("legacy_id", "profile_id").distinct()
    values = pivot_latest(profile_state(attribute_state(rows), pairs), PROFILE_SPEC.routed_names)
    now = (created or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%d %H:%M:%S")
    known = {"userid": F.col("n.profile_id"), "username": F.col("n.username"), "terms": F.lit(False),
             "creationdate": F.lit(now), "lastupdated": F.lit(now),
             **{c: F.col(f"v.{name}") for c, name in PROFILE_SPEC.routes.items()}}
    new = names.alias("n").join(values.alias("v"), "profile_id", "left").select(
        *[known.get(c, typed_null("string")).alias(c) for c in PROFILE_SPEC.columns])
    new = write_snapshot(new, f"{out}/created")
    write_snapshot(inputs.profiles.select(*PROFILE_SPEC.columns).unionByName(new), f"{out}/profiles")
    return new


def merge_duplicate_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The profile table with one profile per person; ``merged`` lists the ids that it replaces.

    Profiles that legacy ids link, directly or through chains, are one
    person's. The one updated last survives, and takes what it lacks from the
    next. Also writes the ID map with surviving ids in place of merged ones.
    """
    inputs, out = load_inputs(spark, folder), out or new_run_folder(spark, "merge_duplicate_profiles")
    with cleared(spark):
        people = same_person(matched_mappings(inputs.id_map, inputs.profiles))
        table = write_snapshot(merged_records(inputs.profiles, people), f"{out}/profiles")
    survivors = table.where(F.size("merged") > 0).select(F.explode("merged").alias("profile_id"), F.col("userid").alias("_survivor"))
    id_map = inputs.id_map.join(survivors, "profile_id", "left").select(*[
        F.coalesce("_survivor", "profile_id").alias(c) if c == "profile_id" else F.col(c) for c in inputs.id_map.columns])
    write_snapshot(id_map, f"{out}/legacy_users")
    return table


def unified(table: DataFrame, columns: tuple[str, ...] = UNIFIED) -> DataFrame:
    """``table`` with each value of ``columns`` in the spelling that most rows use for it in that column.

    Spellings belong together if they differ only in case and in white space at
    the ends, which is removed. Ties go to the first in binary order, and blank
    values become null. Only spellings that have to change are joined back, so
    what is looked up stays far smaller than the table.
    """
    cells = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), stripped(c).alias("spelling")) for c in columns])))
    used = cells.where("spelling <> ''").groupBy("name", "spelling").agg(F.count(F.lit(1)).alias("n"))
    best = used.groupBy("name", F.lower("spelling").alias("same")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("best"))
    changes = used.withColumn("same", F.lower("spelling")).join(best, ["name", "same"]).where("spelling <> best")
    for c in columns:
        own = changes.where(F.col("name") == c).select(F.col("spelling").alias("_from"), F.col("best").alias("_to"))
        table = table.withColumn(c, F.nullif(stripped(c), F.lit(""))).join(own, F.col(c) == F.col("_from"), "left").withColumn(
            c, F.coalesce("_to", c)).drop("_from", "_to")
    return table


def unified_spellings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The migrated profile table with one spelling per gender, status, title, country and place, as a table of its own."""
    out = out or new_run_folder(spark, "unified_spellings")
    return write_snapshot(unified(upsert_snapshot(spark, folder, out)), f"{out}/unified")
