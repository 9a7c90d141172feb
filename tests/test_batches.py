"""Batch planning: ranges cover every row once, ascend without overlap and are about equal."""

from __future__ import annotations

import pytest

import sqlcheck
from eavshift.jobs import runs as J
from eavshift.operators.progress import key_range_batches


def _check_cover(plan, total_rows, total_keys):
    rows = sorted((r.asDict() for r in plan.collect()), key=lambda r: r["batch"])
    assert [r["batch"] for r in rows] == list(range(len(rows)))
    assert sum(r["rows"] for r in rows) == total_rows
    assert sum(r["keys"] for r in rows) == total_keys
    for a, b in zip(rows, rows[1:]):
        assert a["low_key"] <= a["high_key"] < b["low_key"] <= b["high_key"]
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_plan_covers_the_history(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    total = sqlcheck.duck(tables, """
        SELECT count(*) AS n, count(DISTINCT legacy_id) AS k
        FROM (SELECT DISTINCT * FROM profile_attributes WHERE legacy_id IS NOT NULL)""").to_pylist()[0]
    rows = _check_cover(J.batch_plan(spark, tables, batches=7), total["n"], total["k"])
    assert 1 <= len(rows) <= 7


def test_uniform_rows_give_equal_batches(spark):
    # made-up history: 1000 legacy ids with three rows each
    df = spark.createDataFrame([(k, s) for k in range(1000) for s in range(3)], "legacy_id long, seq long")
    rows = _check_cover(key_range_batches(df, "legacy_id", 10), 3000, 1000)
    assert len(rows) == 10
    assert all(abs(r["rows"] - 300) <= 9 for r in rows)
    single = _check_cover(key_range_batches(df, "legacy_id", 1), 3000, 1000)
    assert len(single) == 1


def test_hot_key_is_never_split(spark):
    # made-up history: one legacy id holds half of all rows
    data = [(7, s) for s in range(500)] + [(k, 1000 + k) for k in range(100, 600)]
    df = spark.createDataFrame(data, "legacy_id long, seq long")
    rows = _check_cover(key_range_batches(df, "legacy_id", 4), 1000, 501)
    holders = [r for r in rows if r["low_key"] <= 7 <= r["high_key"]]
    assert len(holders) == 1 and holders[0]["rows"] >= 500
