"""Profiles of the same person: finding them through the ID map, and merging them into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.operators.graph import components
from eavshift.operators.texttime import read_time
from eavshift.spec import PROFILE_SPEC, MigrationSpec

_NEVER = 2**63 - 1


def same_person(matched: DataFrame) -> DataFrame:
    """(profile_id, person) for the profiles of all people who have more than one.

    Only a legacy id with two or more profiles ties profiles together, so all
    others leave the graph before it is searched.
    """
    tying = matched.groupBy("legacy_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    links = matched.join(tying, "legacy_id", "left_semi")
    lowest = links.groupBy("profile_id").agg(F.min("legacy_id").alias("b"))
    people = components(links.join(lowest, "profile_id").select(F.col("legacy_id").alias("a"), "b"))
    return lowest.join(people, F.col("b") == F.col("node")).select("profile_id", F.col("label").alias("person"))


def merged_records(profiles: DataFrame, people: DataFrame, spec: MigrationSpec = PROFILE_SPEC, updated: str = "lastupdated") -> DataFrame:
    """One record per person and an array ``merged`` of the keys it replaces, ascending.

    A person's records are ordered by the time in ``updated``, latest first,
    unreadable ones last, then by key. The first gives the key, and each column
    its first non-null value. Records of nobody in ``people`` pass unchanged.
    """
    members = people.withColumnRenamed("profile_id", spec.key)
    alone = profiles.join(members, spec.key, "left_anti").select(*spec.columns, F.array().cast("array<string>").alias("merged"))
    rank = F.struct(F.coalesce(-F.unix_micros(read_time(updated)), F.lit(_NEVER)), F.col(spec.key))
    ranked = profiles.join(members, spec.key).withColumn("_rank", rank)
    groups = ranked.groupBy("person").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_rank"))).alias(c) for c in spec.columns],
        F.array_sort(F.collect_list(spec.key)).alias("merged"))
    return alone.unionByName(groups.select(*spec.columns, F.array_remove("merged", F.col(spec.key)).alias("merged")))
