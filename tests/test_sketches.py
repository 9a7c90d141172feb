"""Sketch-based reports against exact answers, and the jobs whose result is not fixed by SQL."""

from __future__ import annotations

import pytest

import sqlcheck
from eavshift.jobs import reports as P

NAMED = """
SELECT DISTINCT a.*, f.attribute
FROM profile_attributes a JOIN profile_fields f ON f.fieldid = a.fieldid
"""

FOLDERS = ["odd", "sf0.01"]


def _exact(folder, sql):
    return {r[0]: r[1] for r in sqlcheck.duck(folder, sql).to_pylist() for r in [tuple(r.values())]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_rate_estimates_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    exact = _exact(tables, f"""
        SELECT n.attribute, count(DISTINCT CASE WHEN r.value IS NOT NULL THEN r.legacy_id END)
        FROM (SELECT DISTINCT attribute FROM profile_fields) n LEFT JOIN ({NAMED}) r ON r.attribute = n.attribute
        GROUP BY 1""")
    got = {r["attribute"]: r["users_estimate"] for r in P.approx_field_fill_rates(spark, tables).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert (got[name] == 0) if n == 0 else abs(got[name] - n) <= 0.05 * n, (name, got[name], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_value_estimates_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    exact = _exact(tables, f"SELECT attribute, count(DISTINCT value) FROM ({NAMED}) WHERE value IS NOT NULL GROUP BY 1")
    got = {r["attribute"]: r["distinct_estimate"] for r in P.approx_distinct_values_per_field(spark, tables).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, (name, got[name], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rows_per_user_quantiles_within_one_percent_rank(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    counts = sorted(r["n"] for r in sqlcheck.duck(tables, """
        SELECT count(*) AS n FROM (SELECT DISTINCT * FROM profile_attributes WHERE legacy_id IS NOT NULL)
        GROUP BY legacy_id""").to_pylist())
    users = len(counts)
    got = {r["quantile"]: r["rows_per_user"] for r in P.approx_rows_per_user_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 1.0]
    for q, v in got.items():
        if q == 1.0 and v == counts[-1]:
            continue
        # ranks (1-based) that the value occupies among the sorted counts
        lo = sum(1 for c in counts if c < v) + 1
        hi = sum(1 for c in counts if c <= v)
        target = q * users
        assert hi >= lo and (lo - 0.01 * users <= target <= hi + 0.01 * users), (q, v, lo, hi, target)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_values_reported_within_bounds(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = sqlcheck.duck(tables, f"""
        SELECT attribute, value, count(*) AS n, CAST(sum(count(*)) OVER (PARTITION BY attribute) AS BIGINT) AS total
        FROM ({NAMED}) WHERE value IS NOT NULL GROUP BY 1, 2""").to_pylist()
    exact = {(r["attribute"], r["value"]): (r["n"], r["total"]) for r in rows}
    got = {(r["attribute"], r["value"]): r["rows_estimate"] for r in P.approx_top_values(spark, tables).collect()}
    for key, (n, total) in exact.items():
        if n >= 0.01 * total:
            assert key in got, key
    for key, est in got.items():
        n, total = exact[key]
        assert n >= 0.005 * total, key
        assert abs(est - n) <= 0.0025 * total, (key, est, n, total)


@pytest.mark.parametrize("folder", FOLDERS)
def test_username_drift_against_python_folding(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = sqlcheck.duck(tables, """
        WITH matched AS (SELECT DISTINCT m.legacy_id, m.profile_id
                         FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id)
        SELECT DISTINCT m.legacy_id, m.profile_id, u.username AS legacy_username, p.username AS profile_username
        FROM matched m JOIN legacy_users u ON u.legacy_id = m.legacy_id AND u.profile_id = m.profile_id
        JOIN user_profiles p ON p.userid = m.profile_id
        WHERE u.username IS NOT NULL AND p.username IS NOT NULL""").to_pylist()

    def fold(s):
        return s.strip().casefold()

    expected = {tuple(r.values()) for r in rows if fold(r["legacy_username"]) != fold(r["profile_username"])}
    got = {tuple(r) for r in P.username_drift(spark, tables).collect()}
    assert got == expected
