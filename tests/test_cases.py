"""Hand-sized cases: each made-up input against the exact record both modes must write."""

from __future__ import annotations

import datetime as dt

import pytest

import rows as R
from eavshift.operators.decode import UnknownFieldError
from eavshift.plans.backfill import plan_backfill
from eavshift.sources.tables import MigrationInputs
from eavshift.spec import LEGACY_FIELDS, PROFILE_COLUMNS, PROFILE_SPEC

DECODED = [c for c in PROFILE_SPEC.routes]
RESET = list(PROFILE_SPEC.reset)
T0 = dt.datetime(2016, 1, 1)


def _profile(key):
    """A made-up stored profile whose every column holds an old value."""
    row = {c: f"old {c}" for c in PROFILE_COLUMNS}
    row.update(userid=key, terms=True)
    return row


def _run(spark, mode, attrs, id_map=((1, "a"),), keys=("a", "b"), on_unknown="fail"):
    rows = [(l, f, v, i + 1, T0) for i, (l, f, v) in enumerate(attrs)]
    inputs = MigrationInputs(
        id_map=spark.createDataFrame([(l, p, "n") for l, p in id_map], R.ID_MAP_SCHEMA),
        attributes=spark.createDataFrame(rows, R.ATTR_SCHEMA),
        profiles=spark.createDataFrame([tuple(_profile(k)[c] for c in PROFILE_COLUMNS) for k in keys],
                                       R.PROFILE_SCHEMA),
        fields=spark.createDataFrame(list(LEGACY_FIELDS), R.FIELD_SCHEMA),
    )
    recs = plan_backfill(inputs, mode, on_unknown).records.collect()
    return {r["userid"]: r.asDict() for r in recs}


def _expect(key, mode, **new):
    """The record: reset columns null; decoded columns new, else null (last_row) or old (merge)."""
    rec = _profile(key)
    for c in RESET:
        rec[c] = None
    for c in DECODED:
        rec[c] = new.get(c, None if mode == "last_row" else rec[c])
    return rec


BOTH = ["last_row", "merge"]


@pytest.mark.parametrize("mode", BOTH)
def test_one_row_sets_its_column(spark, mode):
    assert _run(spark, mode, [(1, 8, "bio")]) == {"a": _expect("a", mode, biography="bio")}


def test_each_row_erases_the_last_in_last_row_mode(spark):
    got = _run(spark, "last_row", [(1, 8, "bio"), (1, 5001, "F")])
    assert got == {"a": _expect("a", "last_row", gender="F")}
    got = _run(spark, "merge", [(1, 8, "bio"), (1, 5001, "F")])
    assert got == {"a": _expect("a", "merge", biography="bio", gender="F")}


def test_unrouted_name_still_writes(spark):
    assert _run(spark, "last_row", [(1, 8, "bio"), (1, 6, "555")]) == {"a": _expect("a", "last_row")}
    assert _run(spark, "merge", [(1, 8, "bio"), (1, 6, "555")]) == {"a": _expect("a", "merge", biography="bio")}


@pytest.mark.parametrize("mode", BOTH)
def test_country_fills_two_columns(spark, mode):
    got = _run(spark, mode, [(1, 5009, "ZA")])
    assert got == {"a": _expect("a", mode, homecountry="ZA", currentcountry="ZA")}


@pytest.mark.parametrize("mode", BOTH)
def test_two_title_sources_latest_wins(spark, mode):
    assert _run(spark, mode, [(1, 5006, "Dr"), (1, 1, "Prof")]) == {"a": _expect("a", mode, title="Prof")}


def test_later_null(spark):
    assert _run(spark, "last_row", [(1, 8, "bio"), (1, 8, None)]) == {"a": _expect("a", "last_row")}
    assert _run(spark, "merge", [(1, 8, "bio"), (1, 8, None)]) == {"a": _expect("a", "merge", biography="bio")}


@pytest.mark.parametrize("mode", BOTH)
def test_empty_and_unparsed_values_verbatim(spark, mode):
    assert _run(spark, mode, [(1, 8, "")]) == {"a": _expect("a", mode, biography="")}
    assert _run(spark, mode, [(1, 5002, "not-a-date")]) == {"a": _expect("a", mode, birthdate="not-a-date")}


@pytest.mark.parametrize("mode", BOTH)
def test_nothing_written_without_rows_or_target(spark, mode):
    assert _run(spark, mode, []) == {}
    assert _run(spark, mode, [(1, 8, "bio")], id_map=((1, "missing"), (1, None))) == {}


def test_two_legacy_ids_one_profile(spark):
    attrs = [(1, 8, "x"), (2, 12, "y")]
    id_map = ((1, "a"), (2, "a"))
    assert _run(spark, "last_row", attrs, id_map) == {"a": _expect("a", "last_row", location="y")}
    assert _run(spark, "merge", attrs, id_map) == {"a": _expect("a", "merge", biography="x", location="y")}


@pytest.mark.parametrize("mode", BOTH)
def test_one_legacy_id_two_profiles(spark, mode):
    got = _run(spark, mode, [(1, 8, "bio")], id_map=((1, "a"), (1, "b")))
    assert got == {"a": _expect("a", mode, biography="bio"), "b": _expect("b", mode, biography="bio")}


@pytest.mark.parametrize("mode", BOTH)
def test_unknown_field_fails_or_is_set_aside(spark, mode):
    with pytest.raises(UnknownFieldError):
        _run(spark, mode, [(1, 9999, "x"), (1, 8, "bio")])
    got = _run(spark, mode, [(1, 9999, "x"), (1, 8, "bio")], on_unknown="quarantine")
    assert got == {"a": _expect("a", mode, biography="bio")}


def _resume_inputs(spark, top):
    """Made-up ids 1 to 4, id 2 without a profile; only ids up to ``top`` are in the map."""
    id_map = [(i, p, "n") for i, p in [(1, "a"), (2, "gone"), (3, "c"), (4, "d")] if i <= top]
    attrs = [(i, 8, f"bio {i}", i, T0) for i in range(1, 5)]
    return MigrationInputs(
        id_map=spark.createDataFrame(id_map, R.ID_MAP_SCHEMA),
        attributes=spark.createDataFrame(attrs, R.ATTR_SCHEMA),
        profiles=spark.createDataFrame([tuple(_profile(k)[c] for c in PROFILE_COLUMNS) for k in "acd"],
                                       R.PROFILE_SCHEMA),
        fields=spark.createDataFrame(list(LEGACY_FIELDS), R.FIELD_SCHEMA),
    )
