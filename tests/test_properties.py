"""Properties of the backfill on generated rows: the plain-Python rules hold whatever the row order,
partitioning, copies or ties of the input."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
import rows as R
from eavshift.plans.backfill import plan_backfill
from eavshift.sources.tables import MigrationInputs
from eavshift.spec import LEGACY_FIELDS, PROFILE_COLUMNS

KNOWN_IDS = [fid for fid, _ in LEGACY_FIELDS]
# made-up keys: exact ids, a case variant, a padded one and a null target
TARGETS = ["u1", "u2", "u3", "u4", "U1", " u2", None]
T0 = dt.datetime(2015, 1, 1)

mapping = st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.sampled_from(TARGETS), st.just("name"))
attribute = st.tuples(
    st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.sampled_from(KNOWN_IDS), st.sampled_from([None, 77])),
    st.one_of(st.none(), st.sampled_from(["", "a", "B", " c "])),
)


def _attrs(raw, copies):
    """Give each generated row its own seq and a time stamp; repeat some rows as exact copies."""
    rows = [(l, f, v, i + 1, T0 + dt.timedelta(hours=(7 * i) % 5)) for i, (l, f, v) in enumerate(raw)]
    return rows + [rows[i % len(rows)] for i in copies] if rows else rows


def _inputs(spark, id_map, attrs, order, parts):
    if order:
        id_map, attrs = list(reversed(id_map)), list(reversed(attrs))
    frame = MigrationInputs(
        id_map=spark.createDataFrame(id_map, R.ID_MAP_SCHEMA),
        attributes=spark.createDataFrame(attrs, R.ATTR_SCHEMA),
        profiles=spark.createDataFrame(R.profile_rows(), R.PROFILE_SCHEMA),
        fields=spark.createDataFrame(list(LEGACY_FIELDS), R.FIELD_SCHEMA),
    )
    if parts > 1:
        frame = MigrationInputs(frame.id_map.repartition(parts), frame.attributes.repartition(parts),
                                frame.profiles.repartition(parts), frame.fields)
    return frame


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[PROFILE_COLUMNS.index("userid")])


def _decodable(attrs):
    known = set(KNOWN_IDS)
    return [a for a in attrs if a[1] in known]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(mapping, max_size=8), st.lists(attribute, max_size=14), st.lists(st.integers(0, 20), max_size=3),
       st.booleans(), st.sampled_from([1, 3]))
def test_both_modes_follow_the_rules_in_any_order(spark, id_map, raw, copies, order, parts):
    attrs = _attrs(raw, copies)
    inputs = _inputs(spark, id_map, attrs, order, parts)
    profiles = R.PROFILES
    clean_map = [(l, p, n) for l, p, n in id_map]
    merged = _sorted(plan_backfill(inputs, "merge", "quarantine").records)
    assert merged == brute.merge(clean_map, _decodable(attrs), profiles)
    last = _sorted(plan_backfill(inputs, "last_row", "quarantine").records)
    assert last == brute.last_row(clean_map, _decodable(attrs), profiles)
    # the key set never grows and carried columns never change
    stored = {p["userid"]: p for p in profiles}
    for rec in merged:
        row = dict(zip(PROFILE_COLUMNS, rec))
        assert row["userid"] in stored
        for c in ("creationdate", "lastupdated", "username", "firstname", "lastname", "terms"):
            assert row[c] == stored[row["userid"]].get(c)
