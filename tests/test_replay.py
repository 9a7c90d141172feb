"""The storage-order replay against a plain-Python walk of the same files."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from eavshift.jobs import runs as J
from eavshift.spec import PROFILE_COLUMNS, PROFILE_SPEC

import rows as R

# Made-up mappings and attribute rows, stored in an order that differs from (legacy_id, seq).
ID_MAP = [(2, "u2", "b"), (1, "u1", "a"), (9, "nobody", "z"), (3, "u2", "c"), (1, "u1", "a"), (4, "u4", "d")]
ATTRS = [
    (1, 11, "bio late", 9), (1, 5001, "DE", 1), (1, 11, "bio early", 2),
    (2, 5006, "Dr", 5), (3, 1, "Ms", 3), (3, 6, "f", 4),
    (4, 2, "single", 7), (4, 999, "bad", 8), (4, 6, "m", 6),
]


def _write(folder, bad=True):
    id_map = pa.table({"legacy_id": pa.array([r[0] for r in ID_MAP], pa.int64()),
                       "profile_id": [r[1] for r in ID_MAP], "username": [r[2] for r in ID_MAP]})
    attrs = [r for r in ATTRS if bad or r[1] != 999]
    at = pa.table({"legacy_id": pa.array([r[0] for r in attrs], pa.int64()),
                   "fieldid": pa.array([r[1] for r in attrs], pa.int64()),
                   "value": [r[2] for r in attrs], "seq": pa.array([r[3] for r in attrs], pa.int64()),
                   "changed_at": pa.array([dt.datetime(2016, 1, 1)] * len(attrs), pa.timestamp("us", tz="UTC"))})
    pq.write_table(id_map, f"{folder}/legacy_users.parquet")
    pq.write_table(at, f"{folder}/profile_attributes.parquet")


def _walk(fields, profiles, skip=0, bad=True):
    """Plain-Python walk: each matched row writes a whole record per attribute row, stopping at a bad one."""
    attrs = [r for r in ATTRS if bad or r[1] != 999]
    stored = {}
    for lid, pid, _ in ID_MAP[skip:]:
        if pid not in profiles:
            continue
        for a_lid, fid, value, _seq in attrs:
            if a_lid != lid:
                continue
            if fid not in fields:
                return stored
            name = fields[fid]
            rec = dict(profiles[pid])
            for col in PROFILE_SPEC.columns:
                if col in PROFILE_SPEC.routes:
                    rec[col] = value if PROFILE_SPEC.routes[col] == name else None
                elif col in PROFILE_SPEC.reset:
                    rec[col] = None
            stored[pid] = tuple(rec[c] for c in PROFILE_COLUMNS)
    return stored


def _setup(spark, tmp_path, bad):
    base = R.write_folder(spark, str(tmp_path / "base"))
    folder = str(tmp_path / "replay")
    (tmp_path / "replay").mkdir()
    for table in ("user_profiles", "profile_fields", "resume_marks"):
        spark.read.parquet(f"{base}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    _write(folder, bad)
    fields = {r["fieldid"]: r["attribute"] for r in spark.read.parquet(f"{folder}/profile_fields.parquet").collect()}
    profiles = {r["userid"]: r.asDict() for r in spark.read.parquet(f"{folder}/user_profiles.parquet").collect()}
    return folder, fields, profiles


def _got(df):
    return {r["userid"]: tuple(r) for r in df.collect()}


def test_replay_stops_at_first_bad_row(spark, tmp_path):
    folder, fields, profiles = _setup(spark, tmp_path, bad=True)
    assert _got(J.replay_original_writes(spark, folder)) == _walk(fields, profiles)


def test_replay_without_bad_rows(spark, tmp_path):
    folder, fields, profiles = _setup(spark, tmp_path, bad=False)
    got = _got(J.replay_original_writes(spark, folder))
    assert got == _walk(fields, profiles, bad=False)
    assert set(got) == {"u1", "u2", "u4"}


def test_counter_resume_skips_rows_in_storage_order(spark, tmp_path):
    folder, fields, profiles = _setup(spark, tmp_path, bad=False)
    for counter in (0, 1, 2, 4, 6):
        got = _got(J.resume_by_match_counter(spark, folder, counter=counter))
        assert got == _walk(fields, profiles, skip=counter, bad=False)
