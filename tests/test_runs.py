"""Runs that write: snapshots, audits, quarantines and ledger rows, in a crash-safe order."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import rows as R
import sqlcheck
from eavshift.jobs import runs as J
from eavshift.operators.decode import UnknownFieldError
from eavshift.plans.backfill import plan_backfill
from eavshift.sources.store import KeyedStore, ProgressLedger
from eavshift.spec import PROFILE_SCHEMA


@pytest.fixture()
def odd(data_dir):
    return f"{data_dir}/odd"


def test_migration_fails_before_any_write(spark, odd, tmp_path):
    out = tmp_path / "failed"
    with pytest.raises(UnknownFieldError):
        J.run_profile_migration(spark, odd, out=str(out))
    assert not out.exists() or not any(out.rglob("*.parquet"))


def test_resume_continues_above_the_recorded_high_key(spark, odd, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    first = J.resume_backfill(spark, odd, job="fresh_job", out=str(tmp_path / "a"), ledger_path=ledger_path)
    assert first.count() > 0
    second = J.resume_backfill(spark, odd, job="fresh_job", out=str(tmp_path / "b"), ledger_path=ledger_path)
    assert second.count() == 0
    rows = sorted(r["batch_id"] for r in ProgressLedger(spark, ledger_path).read().collect())
    assert rows == [0]  # nothing was above the high key, so nothing was recorded


def test_batches_write_only_what_they_change(spark, tmp_path):
    folder, out = R.write_folder(spark, str(tmp_path / "tables")), str(tmp_path / "batched")
    table = J.batched_backfill(spark, folder, width=1, out=out)
    assert sorted(map(repr, table.collect())) == sorted(map(repr, J.upsert_snapshot(spark, folder).collect()))
    ledger = ProgressLedger(spark, f"{out}/ledger").read().orderBy("high_key").collect()
    assert [r["high_key"] for r in ledger] == sorted({row[0] for row in R.ID_MAP})
    changed = {r["high_key"]: [c["profile_id"] for c in spark.read.parquet(r["snapshot"]).collect()] for r in ledger}
    assert {k: v for k, v in changed.items() if v} == {10: ["u1"], 11: ["u4"], 12: ["u4"], 16: ["u2"]}


def test_keyed_store_replaces_by_key_and_reruns_change_nothing(spark, tmp_path):
    inputs = R.inputs(spark)
    records = plan_backfill(inputs, "merge").records
    store = KeyedStore(spark, str(tmp_path / "store"), "userid", base=inputs.profiles)
    store.put(records)
    once = sorted(map(tuple, store.read(PROFILE_SCHEMA).collect()), key=str)
    store.put(records)
    assert sorted(map(tuple, store.read(PROFILE_SCHEMA).collect()), key=str) == once
    store.put(records.where(F.col("userid") == "u1").withColumn("title", F.lit("Sir")))
    got = {r["userid"]: r for r in store.read(PROFILE_SCHEMA).collect()}
    assert got["u1"]["title"] == "Sir" and len(got) == len(once)
    assert got["u3"]["biography"] == "kept"       # never written: the stored row stays
