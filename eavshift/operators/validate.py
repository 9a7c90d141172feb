"""Checks on the inputs before a migration and on the output after it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavshift.functions.columns import count_where, differs
from eavshift.operators.audit import one_row
from eavshift.spec import PROFILE_SPEC, MigrationSpec


class ValidationError(RuntimeError):
    """A check that must pass before (or after) writing failed."""


def id_map_checks(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """(check_name, rows) for the six ID-map checks; every check is always listed."""
    stored = id_map.select("legacy_id", "profile_id", "username")
    copies = stored.groupBy("legacy_id", "profile_id", "username").agg(F.count(F.lit(1)).alias("_copies"))
    existing = profiles.select(F.col(key).alias("profile_id"), F.lit(True).alias("_exists"))
    rows = copies.join(existing, "profile_id", "left")
    per_row = rows.agg(
        count_where(F.col("_copies") > 1).alias("repeated_row"),
        count_where(F.col("profile_id").isNull()).alias("null_target"),
        count_where(F.col("profile_id").isNotNull() & F.col("_exists").isNull()).alias("no_profile"),
        count_where(F.col("profile_id") != F.lower(F.col("profile_id"))).alias("not_lower_case"),
    )
    pairs = stored.where(F.col("profile_id").isNotNull()).select("legacy_id", "profile_id").distinct()
    shared = pairs.groupBy("profile_id").agg(F.count(F.lit(1)).alias("_n")).agg(
        count_where(F.col("_n") >= 2).alias("shared_target"))
    multi = pairs.groupBy("legacy_id").agg(F.count(F.lit(1)).alias("_n")).agg(
        count_where(F.col("_n") >= 2).alias("multi_target"))
    names = ["repeated_row", "null_target", "no_profile", "not_lower_case"]
    metrics = [(n, per_row.select(n)) for n in names] + [("shared_target", shared), ("multi_target", multi)]
    wide = one_row(metrics)
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("rows"))
                                for n, _ in metrics]))
    return wide.select(stack.alias("c")).select("c.check_name", F.col("c.rows").cast("bigint").alias("rows"))


def target_key_report(profiles: DataFrame, spec: MigrationSpec = PROFILE_SPEC) -> DataFrame:
    """One row: profiles, null keys, repeated keys and rows missing a required column."""
    key = spec.key
    per_key = profiles.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = F.lit(False)
    for c in spec.required:
        missing = missing | F.col(c).isNull()
    metrics = [
        ("profiles", profiles.agg(F.count(F.lit(1)))),
        ("null_keys", profiles.agg(count_where(F.col(key).isNull()))),
        ("repeated_keys", per_key.agg(count_where(F.col("_n") > 1))),
        ("null_required", profiles.agg(count_where(missing))),
    ]
    return one_row(metrics)


def require_zero(report: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Raise :class:`ValidationError` when any of ``columns`` of the one-row report is above 0."""
    row = report.first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise ValidationError(f"{what} failed: {bad}")
    return report


def digest(columns: Iterable[str]) -> Column:
    """The SHA-256 of a row's ``columns``. It tells null from '', and one column's text from the next one's."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def compare_tables(before: DataFrame, after: DataFrame, rewritten: DataFrame,
                   spec: MigrationSpec = PROFILE_SPEC) -> DataFrame:
    """One row comparing a table with its rewritten successor by key.

    Rows meet as digests, so the tables' texts are not shuffled.
    """
    key = spec.key

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(
            F.col(key).alias(f"_{name[0]}_{key}"), digest(spec.carried).alias(f"_{name[0]}_carried"),
            digest(spec.columns).alias(f"_{name[0]}_all"), F.lit(True).alias(f"_in_{name}"))

    b, a = side(before, "before"), side(after, "after")
    hit = rewritten.select(F.col(key).alias("_r_key"), F.lit(True).alias("_rewritten")).distinct()
    pairs = b.join(a, F.col(f"_b_{key}") == F.col(f"_a_{key}"), "full_outer").join(
        hit, F.coalesce(F.col(f"_b_{key}"), F.col(f"_a_{key}")) == F.col("_r_key"), "left"
    )
    both = F.col("_in_before").isNotNull() & F.col("_in_after").isNotNull()
    return pairs.agg(
        count_where(F.col("_in_before").isNotNull()).alias("rows_before"),
        count_where(F.col("_in_after").isNotNull()).alias("rows_after"),
        count_where(F.col("_in_after").isNull()).alias("keys_lost"),
        count_where(F.col("_in_before").isNull()).alias("keys_added"),
        count_where(both & differs("_b_carried", "_a_carried")).alias("carried_changed"),
        count_where(both & F.col("_rewritten").isNull() & differs("_b_all", "_a_all")).alias("untouched_changed"),
        F.count_distinct(F.col("_r_key")).alias("rewritten"),
    ).select(*[F.col(c).cast("bigint") for c in
               ["rows_before", "rows_after", "keys_lost", "keys_added", "carried_changed",
                "untouched_changed", "rewritten"]])
