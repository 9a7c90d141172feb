"""From decoded attribute rows to wide records.

The history is first collapsed per (legacy_id, attribute) into an *attribute
state*: the latest non-null value and the latest value of any kind. That
aggregate is combined on the map side, so a legacy user owning a large share of
all rows leaves at most one row per attribute name before any shuffle. Only
the collapsed state is joined to the matched mappings and pivoted per profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavshift.functions.columns import latest, latest_non_null, typed_null
from eavshift.spec import PROFILE_SPEC, MigrationSpec

STATE_COLUMNS = ("legacy_id", "attribute", "value", "value_seq", "last_value", "last_seq")


def attribute_state(decoded: DataFrame) -> DataFrame:
    """Per (legacy_id, attribute): latest non-null value and its seq, latest value and its seq.

    Repeated deliveries do not change any of these maxima, so no separate
    de-duplication pass is needed.
    """
    has_value = F.col("value").isNotNull()
    return decoded.groupBy("legacy_id", "attribute").agg(
        latest_non_null("value", ["seq"]).alias("value"),
        F.max(F.when(has_value, F.col("seq"))).alias("value_seq"),
        latest("value", ["seq"]).alias("last_value"),
        F.max("seq").alias("last_seq"),
    )


def profile_state(state: DataFrame, matched: DataFrame) -> DataFrame:
    """The attribute state of each matched mapping, keyed by its profile_id."""
    return state.join(matched, "legacy_id")


def _pivot_aggs(names) -> list[Column]:
    return [
        latest(
            "value",
            ["legacy_id", "value_seq"],
            (F.col("attribute") == F.lit(name)) & F.col("value_seq").isNotNull(),
        ).alias(name)
        for name in names
    ]


def _last_winner() -> Column:
    return F.max_by(
        F.struct(
            F.col("legacy_id"),
            F.col("last_seq").alias("seq"),
            F.col("attribute"),
            F.col("last_value").alias("value"),
        ),
        F.struct("legacy_id", "last_seq"),
    ).alias("_last")


LAST_ROW_COLUMNS = ["profile_id", "_last.legacy_id", "_last.seq", "_last.attribute", "_last.value"]


def pivot_latest(pstate: DataFrame, names, by: tuple[str, ...] = ("profile_id",)) -> DataFrame:
    """One row per profile: for each name, the non-null value with the highest (legacy_id, seq).

    ``_touched_seq`` is the highest seq of any decoded row of the profile, used
    for incremental rebuilds. ``by`` may add columns that split a profile's row.
    """
    return pstate.groupBy(*by).agg(*_pivot_aggs(names), F.max("last_seq").alias("_touched_seq"))


def user_values(decoded: DataFrame, names) -> DataFrame:
    """One row per legacy user with decoded rows: for each name, the non-null value with the highest seq.

    Its shuffle is keyed by legacy_id alone, so a join on that id needs no other.
    """
    return decoded.groupBy("legacy_id").agg(*[
        F.max_by("value", F.when((F.col("attribute") == name) & F.col("value").isNotNull(), F.col("seq"))).alias(name)
        for name in names
    ])


def last_rows(pstate: DataFrame) -> DataFrame:
    """One row per profile: the decoded row with the highest (legacy_id, seq), whatever its value."""
    return (
        pstate.groupBy("profile_id")
        .agg(_last_winner(), F.max("last_seq").alias("_touched_seq"))
        .select(*LAST_ROW_COLUMNS, "_touched_seq")
    )


def _record(profile_cols: dict[str, Column], routed: dict[str, Column], spec: MigrationSpec,
            key: Column) -> list[Column]:
    out = []
    for c in spec.columns:
        dtype = spec.column_type(c).simpleString()
        if c == spec.key:
            expr = key
        elif c in spec.routes:
            expr = routed[c]
        elif c in spec.reset:
            expr = typed_null(dtype)
        else:
            expr = profile_cols[c]
        out.append(expr.cast(dtype).alias(c))
    return out


def merge_records(pivot: DataFrame, profiles: DataFrame, spec: MigrationSpec = PROFILE_SPEC,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Merge mode: each routed column takes the new non-null value, else keeps the stored one."""
    p = profiles.select(*[F.col(c).alias(f"_old_{c}") for c in spec.columns])
    joined = pivot.join(p, F.col("profile_id") == F.col(f"_old_{spec.key}"))
    old = {c: F.col(f"_old_{c}") for c in spec.columns}
    routed = {c: F.coalesce(F.col(name), old[c]) for c, name in spec.routes.items()}
    return joined.select(*_record(old, routed, spec, F.col("profile_id")), *extra)


def merged_table(pivot: DataFrame, profiles: DataFrame, spec: MigrationSpec = PROFILE_SPEC) -> DataFrame:
    """All of ``profiles``, those in ``pivot`` rewritten in merge mode. One join serves both."""
    stored = profiles.select(*[F.col(c).alias(f"_old_{c}") for c in spec.columns])
    joined = stored.join(pivot, F.col(f"_old_{spec.key}") == F.col("profile_id"), "left")
    old = {c: F.col(f"_old_{c}") for c in spec.columns}
    routed = {c: F.coalesce(F.col(name), old[c]) for c, name in spec.routes.items()}
    records = zip(spec.columns, _record(old, routed, spec, old[spec.key]))
    return joined.select(*[F.when(F.col("profile_id").isNotNull(), new).otherwise(old[c]).alias(c) for c, new in records])


def last_row_records(last: DataFrame, profiles: DataFrame, spec: MigrationSpec = PROFILE_SPEC,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Last-row mode: the winning row's value fills the columns its name routes to; the other routed
    columns become null."""
    p = profiles.select(*[F.col(c).alias(f"_old_{c}") for c in spec.columns])
    joined = last.join(p, F.col("profile_id") == F.col(f"_old_{spec.key}"))
    old = {c: F.col(f"_old_{c}") for c in spec.columns}
    routed = {c: F.when(F.col("attribute") == F.lit(name), F.col("value")) for c, name in spec.routes.items()}
    return joined.select(*_record(old, routed, spec, F.col("profile_id")), *extra)


def records_of_both_modes(pstate: DataFrame, profiles: DataFrame, spec: MigrationSpec = PROFILE_SPEC) -> DataFrame:
    """One row per rewritten profile with the structs ``stored``, ``merge`` and ``last_row``.

    They hold the record as it is and as each mode writes it. One aggregation
    of the history and one join with the profiles serve all three.
    """
    both = pstate.groupBy("profile_id").agg(*_pivot_aggs(spec.routed_names), _last_winner())
    joined = both.join(profiles.select(F.struct(*spec.columns).alias("stored")), F.col("profile_id") == F.col(f"stored.{spec.key}"))
    old = {c: F.col(f"stored.{c}") for c in spec.columns}
    merge = {c: F.coalesce(F.col(name), old[c]) for c, name in spec.routes.items()}
    last = {c: F.when(F.col("_last.attribute") == F.lit(name), F.col("_last.value")) for c, name in spec.routes.items()}
    return joined.select("stored", *[
        F.struct(*_record(old, routed, spec, F.col("profile_id"))).alias(mode) for mode, routed in (("merge", merge), ("last_row", last))])


def row_updates(decoded_pairs: DataFrame, profiles: DataFrame, spec: MigrationSpec = PROFILE_SPEC) -> DataFrame:
    """The full record each decoded row would write on its own, as the per-row writes did."""
    p = profiles.select(*[F.col(c).alias(f"_old_{c}") for c in spec.columns])
    joined = decoded_pairs.join(p, F.col("profile_id") == F.col(f"_old_{spec.key}"))
    old = {c: F.col(f"_old_{c}") for c in spec.columns}
    routed = {c: F.when(F.col("attribute") == F.lit(name), F.col("value")) for c, name in spec.routes.items()}
    return joined.select(F.col("seq"), *_record(old, routed, spec, F.col("profile_id")))


def attribute_maps(pstate: DataFrame) -> DataFrame:
    """One map per profile from each name with a non-null value to its latest value."""
    per_name = pstate.groupBy("profile_id", "attribute").agg(
        latest("value", ["legacy_id", "value_seq"], F.col("value_seq").isNotNull()).alias("value")
    )
    kept = F.when(F.col("value").isNotNull(), F.struct("attribute", "value"))
    agg = per_name.groupBy("profile_id").agg(F.collect_list(kept).alias("_entries"))
    return agg.select(
        "profile_id",
        F.map_from_entries(F.col("_entries")).alias("attributes"),
        F.size(F.col("_entries")).cast("int").alias("names"),
    )
