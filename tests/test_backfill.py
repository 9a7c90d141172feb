"""The merge and last-row backfills against the plain-Python rules, on hand-built rows."""

from __future__ import annotations

import pytest

import brute
import rows as R
from eavshift.operators.decode import UnknownFieldError
from eavshift.plans.backfill import plan_backfill
from eavshift.spec import PROFILE_COLUMNS


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[PROFILE_COLUMNS.index("userid")])


def test_merge_matches_rules(spark):
    got = _sorted(plan_backfill(R.inputs(spark), mode="merge").records)
    assert got == brute.merge(R.ID_MAP, R.ATTRS, R.PROFILES)
    by_id = {r[PROFILE_COLUMNS.index("userid")]: dict(zip(PROFILE_COLUMNS, r)) for r in got}
    assert set(by_id) == {"u1", "u2", "u4"}
    assert by_id["u1"]["biography"] == "bio v2"       # the later null does not erase it
    assert by_id["u1"]["homecountry"] == by_id["u1"]["currentcountry"] == "DE"
    assert by_id["u1"]["title"] == "Mr"               # no title row: stored value kept
    assert by_id["u1"]["hometown"] is None and by_id["u1"]["imageurl"] is None
    assert by_id["u4"]["title"] == ""                 # '' from the higher legacy id wins
    assert by_id["u2"]["birthdate"] == "1990-02-03"   # highest seq, not latest changed_at


def test_last_row_matches_rules(spark):
    got = _sorted(plan_backfill(R.inputs(spark), mode="last_row").records)
    assert got == brute.last_row(R.ID_MAP, R.ATTRS, R.PROFILES)
    by_id = {r[PROFILE_COLUMNS.index("userid")]: dict(zip(PROFILE_COLUMNS, r)) for r in got}
    assert by_id["u1"]["biography"] is None           # winner is the null biography row
    assert by_id["u1"]["homecountry"] is None


def test_fail_mode_raises_before_any_write(spark):
    with pytest.raises(UnknownFieldError):
        plan_backfill(R.inputs(spark, with_bad=True), mode="merge", on_unknown="fail")


def test_quarantine_mode_sets_rows_aside(spark):
    plan = plan_backfill(R.inputs(spark, with_bad=True), mode="merge", on_unknown="quarantine")
    assert _sorted(plan.records) == brute.merge(R.ID_MAP, R.ATTRS + R.BAD_ATTRS, R.PROFILES)
    assert {tuple(r) for r in plan.rejected.collect()} == brute.rejected(R.ID_MAP, R.ATTRS + R.BAD_ATTRS, R.PROFILES)
    assert plan.rejected.count() == 2                 # the repeated bad row is listed once


def test_incremental_keeps_only_touched_profiles(spark):
    recs = plan_backfill(R.inputs(spark), mode="merge", since_seq=7).records
    assert {r["userid"] for r in recs.collect()} == {"u1", "u2"}
