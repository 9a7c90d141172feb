"""Restarts after a crash, partial folders, pushed-down ranges and generated JDBC queries."""

from __future__ import annotations

import time

import pytest
from eavshift.jobs import runs as J
from eavshift.operators.reshape import user_values
from eavshift.sources.jdbc import bounds_query, id_map_subquery
from eavshift.sources.store import ProgressLedger


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_recorded_times_are_right_in_any_local_zone(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = ProgressLedger(spark, str(tmp_path / "l")).append("j", 0, 1, None)
        assert abs(row.selectExpr("unix_timestamp(recorded_at)").first()[0] - time.time()) < 60
    finally:
        monkeypatch.undo()
        time.tzset()


def test_bounds_queries_are_valid_for_tables_and_subqueries(spark, odd):
    spark.read.parquet(f"{odd}/legacy_users.parquet").createOrReplaceTempView("legacy_users")
    for relation in ("legacy_users", id_map_subquery()):
        row = spark.sql(bounds_query(relation, "legacy_id")).first()
        assert row["lo"] <= row["hi"]
    spark.catalog.dropTempView("legacy_users")


def test_the_progress_report_is_recorded_after_it_is_written(spark, odd, tmp_path):
    report = J.progress_ledger(spark, odd, out=str(tmp_path))
    ledger = ProgressLedger(spark, f"{tmp_path}/ledger").read()
    assert {r["batch_id"] for r in ledger.collect()} == {r["batch_id"] for r in report.collect()}


def test_the_history_is_shuffled_once_to_meet_its_users(spark):
    history = spark.createDataFrame(
        [(1, "title", "old", 1), (1, "title", "new", 3), (1, "title", None, 5), (1, "gender", "x", 2), (2, "title", None, 4)],
        "legacy_id long, attribute string, value string, seq long")
    users = spark.createDataFrame([(1, "a"), (2, "b")], "legacy_id long, profile_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = user_values(history, ["title", "gender"]).join(users, "legacy_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # one for each table
        assert sorted(map(tuple, joined.collect())) == [(1, "new", "x", "a"), (2, None, None, "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
