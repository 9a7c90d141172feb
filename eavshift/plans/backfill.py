"""The end-to-end backfill: matched mappings, validation, decoding, pivot and records.

Two modes:

* ``merge`` (the default): each routed column takes the profile's latest
  non-null value of its attribute name, ordered by (legacy_id, seq), and keeps
  the stored value when there is none.
* ``last_row``: what the original per-row writes leave behind. Every decoded
  row wrote a whole record with one attribute set, so only the profile's last
  row, by (legacy_id, seq), survives, and it erases the other routed columns.

Attribute rows of matched users with a null or unknown field id either stop
the job before anything is written (``on_unknown='fail'``) or are set aside
(``'quarantine'``). A run returns only the rewritten records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.operators.decode import UnknownFieldError, decode, undecodable
from eavshift.operators.reshape import (
    attribute_state,
    last_row_records,
    last_rows,
    merge_records,
    pivot_latest,
    profile_state,
)
from eavshift.operators.resolve import matched_mappings
from eavshift.sources.tables import MigrationInputs
from eavshift.spec import PROFILE_SPEC, MigrationSpec

MODES = ("merge", "last_row")
ON_UNKNOWN = ("fail", "quarantine")


@dataclass(frozen=True)
class BackfillPlan:
    """The lazy parts of one backfill run."""

    matched: DataFrame        # (legacy_id, profile_id)
    rejected: DataFrame       # set-aside rows of matched users: legacy_id, fieldid, value, seq
    state: DataFrame          # per (profile_id, legacy_id, attribute) collapsed history
    records: DataFrame        # rewritten records, the spec's columns


def rejected_rows(attributes: DataFrame, fields: DataFrame, matched: DataFrame) -> DataFrame:
    """Distinct rows of matched legacy users whose field id is null or unknown.

    Only the two id columns are scanned to find them; a row is listed once even
    when its legacy id matches several profiles (a semi-join does not repeat rows).
    """
    rows = attributes.select("legacy_id", "fieldid", "value", "seq").where(F.col("legacy_id").isNotNull())
    return (
        undecodable(rows, fields)
        .join(matched.select("legacy_id"), "legacy_id", "left_semi")
        .distinct()
        .select("legacy_id", "fieldid", "value", "seq")
    )


def check_no_rejected(attributes: DataFrame, fields: DataFrame, matched: DataFrame) -> None:
    """Raise :class:`UnknownFieldError` when any matched user's row would be set aside.

    One bounded action over the three id columns only: the value column, the
    widest, is not read, and no de-duplication is needed to prove absence.
    """
    ids = attributes.select("legacy_id", "fieldid", "seq").where(F.col("legacy_id").isNotNull())
    sample = undecodable(ids, fields).join(matched.select("legacy_id"), "legacy_id", "left_semi").limit(5).collect()
    if sample:
        shown = ", ".join(f"(legacy_id={r['legacy_id']}, fieldid={r['fieldid']}, seq={r['seq']})" for r in sample)
        raise UnknownFieldError(
            "attribute rows of matched users have a null or unknown field id, e.g. " + shown
            + "; nothing was written. Extend the dictionary or run with on_unknown='quarantine'."
        )


def plan_backfill(
    inputs: MigrationInputs,
    mode: str = "merge",
    on_unknown: str = "fail",
    spec: MigrationSpec = PROFILE_SPEC,
    above: int | None = None,
    since_seq: int | None = None,
) -> BackfillPlan:
    """Build (and, with ``on_unknown='fail'``, validate) one backfill.

    ``above``: only mappings with legacy_id above it take part (resume).
    ``since_seq``: keep only profiles with a decoded row whose seq is above it;
    their values still come from their full history.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if on_unknown not in ON_UNKNOWN:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN}")
    id_map = inputs.id_map if above is None else inputs.id_map.where(F.col("legacy_id") > F.lit(above))
    matched = matched_mappings(id_map, inputs.profiles, spec.key)
    attributes = inputs.attributes
    rejected = rejected_rows(attributes, inputs.fields, matched)
    if on_unknown == "fail":
        check_no_rejected(attributes, inputs.fields, matched)

    rows = attributes.select("legacy_id", "fieldid", "value", "seq").where(F.col("legacy_id").isNotNull())
    users = matched
    if since_seq is not None:
        recent = decode(rows.where(F.col("seq") > since_seq).select("legacy_id", "fieldid"), inputs.fields)
        touched = matched.join(recent, "legacy_id", "left_semi").select("profile_id").distinct()
        users = matched.join(touched, "profile_id", "left_semi")
        rows = rows.join(users, "legacy_id", "left_semi")
    pstate = profile_state(attribute_state(decode(rows, inputs.fields)), users)
    if mode == "merge":
        records = merge_records(pivot_latest(pstate, spec.routed_names), inputs.profiles, spec)
    else:
        records = last_row_records(last_rows(pstate), inputs.profiles, spec)
    return BackfillPlan(matched, rejected, pstate, records)
