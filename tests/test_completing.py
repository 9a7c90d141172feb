"""Missing profiles, duplicate profiles and spellings, against plain-Python versions on the odd tables and made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import rows as made
from eavshift.jobs.completing import UNIFIED, create_missing_profiles, merge_duplicate_profiles, unified, unified_spellings
from eavshift.jobs.runs import upsert_snapshot
from eavshift.operators.texttime import read_time
from eavshift.sources.tables import load_inputs
from eavshift.spec import PROFILE_COLUMNS, PROFILE_SPEC


def _by_id(df):
    found = [r.asDict() for r in df.collect()]
    assert len(found) == len({r["userid"] for r in found})
    return {r["userid"]: r for r in found}


@pytest.fixture(scope="module", params=["odd", "made"])
def folder(request, spark, data_dir, tmp_path_factory):
    return f"{data_dir}/odd" if request.param == "odd" else made.write_folder(spark, str(tmp_path_factory.mktemp("made")), with_bad=True)


def test_missing_profiles_equal_a_plain_version(spark, folder, tmp_path):
    inputs = load_inputs(spark, folder)
    have = {r["userid"].strip().lower() for r in inputs.profiles.collect()}
    owners, names = defaultdict(set), defaultdict(list)
    for legacy, target, username in {tuple(r) for r in inputs.id_map.select("legacy_id", "profile_id", "username").collect()}:
        key = (target or "").strip().lower()
        if key and key not in have:
            owners[key].add(legacy)
            names[key] += [] if username is None else [(-legacy, username.encode(), username)]
    decoded, history = {r["fieldid"]: r["attribute"] for r in inputs.fields.collect()}, defaultdict(list)
    for r in inputs.attributes.collect():
        if r["fieldid"] in decoded and r["value"] is not None:
            history[r["legacy_id"], decoded[r["fieldid"]]].append((r["seq"], r["value"]))
    want = {}
    for key, users in owners.items():
        want[key] = dict.fromkeys(PROFILE_COLUMNS) | {
            "userid": key, "username": min(names[key])[2] if names[key] else None, "terms": False,
            "creationdate": "2020-01-02 03:04:05", "lastupdated": "2020-01-02 03:04:05"}
        for column, name in PROFILE_SPEC.routes.items():
            values = [(u, *h) for u in users for h in history[u, name]]
            want[key][column] = max(values)[2] if values else None
    got = create_missing_profiles(spark, folder, str(tmp_path), dt.datetime(2020, 1, 2, 3, 4, 5))
    assert want and _by_id(got) == want
    assert _by_id(spark.read.parquet(f"{tmp_path}/profiles")) == _by_id(inputs.profiles) | want


def _merged(profiles, times, links):
    """Plain version: union-find over profiles that share a legacy id, then the first value in order."""
    parent = {p: p for p in profiles}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    first = {}
    for legacy, target in links:
        if target in parent:
            parent[top(target)] = top(first.setdefault(legacy, target))
    people = defaultdict(list)
    for p in profiles:
        people[top(p)].append(p)
    out = {}
    for own in people.values():
        own.sort(key=lambda p: (times[p] is None, -(times[p] or 0), p))
        values = {c: next((profiles[p][c] for p in own if profiles[p][c] is not None), None) for c in PROFILE_COLUMNS}
        out[own[0]] = values | {"userid": own[0], "merged": sorted(own[1:])}
    return out


def test_merged_people_equal_a_plain_version(spark, folder, tmp_path):
    inputs = load_inputs(spark, folder)
    times = {r[0]: r[1] for r in inputs.profiles.select("userid", read_time("lastupdated").cast("double")).collect()}
    links = [tuple(r) for r in inputs.id_map.select("legacy_id", "profile_id").collect()]
    want = _merged(_by_id(inputs.profiles), times, links)
    assert _by_id(merge_duplicate_profiles(spark, folder, str(tmp_path))) == want
    survivor = {m: p for p, r in want.items() for m in r["merged"]}
    new_map = spark.read.parquet(f"{tmp_path}/legacy_users").select("legacy_id", "profile_id").collect()
    assert Counter(map(tuple, new_map)) == Counter((u, survivor.get(p, p)) for u, p in links)


def test_chains_of_profiles_become_one_person(spark, tmp_path):
    ids = [f"p{i}" for i in range(8)]
    profiles = {p: dict.fromkeys(PROFILE_COLUMNS) | {"userid": p} for p in ids}
    profiles["p2"] |= {"lastupdated": "2015-01-01 00:00:00", "title": ""}
    profiles["p4"] |= {"lastupdated": "1450000000000", "terms": False}
    profiles["p1"] |= {"lastupdated": "soon", "title": "Dr", "gender": "f"}
    links = [(1, "p0"), (1, "p1"), (2, "p1"), (2, "p2"), (3, "p2"), (3, "p3"), (4, "p4"), (3, "p4"), (5, "p5"), (6, "p5"), (6, "none"), (6, "P6"), (1, "p0")]
    made_map = spark.createDataFrame([(u, p, None) for u, p in links], made.ID_MAP_SCHEMA)
    made_map.write.parquet(f"{tmp_path}/legacy_users.parquet")
    spark.createDataFrame([tuple(r.values()) for r in profiles.values()], made.PROFILE_SCHEMA).write.parquet(f"{tmp_path}/user_profiles.parquet")
    got = _by_id(merge_duplicate_profiles(spark, str(tmp_path), f"{tmp_path}/out"))
    assert got == _merged(profiles, {p: {"p2": 1420070400.0, "p4": 1.45e9}.get(p) for p in ids}, links)
    assert got["p4"]["merged"] == ["p0", "p1", "p2", "p3"] and got["p4"]["title"] == "" and got["p4"]["gender"] == "f"


def _unified(table):
    for c in UNIFIED:
        used = defaultdict(Counter)
        for r in table.values():
            if (r[c] or "").strip():
                used[r[c].strip().lower()][r[c].strip()] += 1
        best = {k: min(n, key=lambda s: (-n[s], s.encode())) for k, n in used.items()}
        table = {i: r | {c: best.get((r[c] or "").strip().lower())} for i, r in table.items()}
    return table


def test_spellings_equal_a_plain_version(spark, folder):
    verbatim = upsert_snapshot(spark, folder)
    got = unified_spellings(spark, folder)
    assert got.columns == verbatim.columns and _by_id(got) == _unified(_by_id(verbatim))
    assert _by_id(unified(got)) == _by_id(got)


def test_odd_spellings(spark):
    values = ["M", "m", " m ", "male", "Male", "ÉIRE", "éire", "ÉIRE", "a  b", "a b", "A B", " ", "", None, "ΟΣ", "ος"]
    table = {f"u{i}": dict.fromkeys(PROFILE_COLUMNS) | {"userid": f"u{i}", "gender": v, "title": v, "biography": v} for i, v in enumerate(values)}
    got = _by_id(unified(spark.createDataFrame([tuple(r.values()) for r in table.values()], made.PROFILE_SCHEMA)))
    assert got == _unified(table) and got["u0"]["gender"] == "m" and got["u3"]["gender"] == "Male"
