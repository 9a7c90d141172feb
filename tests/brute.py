"""Plain-Python versions of the backfill rules, written for clarity, to check the Spark jobs."""

from __future__ import annotations

from eavshift.spec import LEGACY_FIELDS, PROFILE_COLUMNS, PROFILE_SPEC


def matched(id_map, profiles):
    keys = {p["userid"] for p in profiles}
    return {(l, p) for l, p, _ in id_map if l is not None and p is not None and p in keys}


def decoded(id_map, attrs, profiles):
    names = dict(LEGACY_FIELDS)
    out = set()
    for l, p in matched(id_map, profiles):
        for al, fid, value, seq, _ in attrs:
            if al == l and fid in names:
                out.add((p, l, seq, names[fid], value))
    return out


def rejected(id_map, attrs, profiles):
    names = dict(LEGACY_FIELDS)
    ids = {l for l, _ in matched(id_map, profiles)}
    return {(l, f, v, s) for l, f, v, s, _ in attrs if l in ids and (f is None or f not in names)}


def _record(profile, updates):
    rec = {c: profile.get(c) for c in PROFILE_COLUMNS}
    for c in PROFILE_SPEC.reset:
        rec[c] = None
    rec.update(updates)
    return tuple(rec[c] for c in PROFILE_COLUMNS)


def merge(id_map, attrs, profiles):
    by_key = {p["userid"]: p for p in profiles}
    rows = decoded(id_map, attrs, profiles)
    out = []
    for pid in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == pid]
        updates = {}
        for column, name in PROFILE_SPEC.routes.items():
            cands = [r for r in mine if r[3] == name and r[4] is not None]
            if cands:
                updates[column] = max(cands, key=lambda r: (r[1], r[2]))[4]
        out.append(_record(by_key[pid], updates))
    return out


def last_row(id_map, attrs, profiles):
    by_key = {p["userid"]: p for p in profiles}
    rows = decoded(id_map, attrs, profiles)
    out = []
    for pid in sorted({r[0] for r in rows}):
        win = max((r for r in rows if r[0] == pid), key=lambda r: (r[1], r[2]))
        updates = {c: (win[4] if name == win[3] else None) for c, name in PROFILE_SPEC.routes.items()}
        out.append(_record(by_key[pid], updates))
    return out
