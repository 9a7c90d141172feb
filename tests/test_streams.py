"""Stream jobs fed in shuffled chunks with repeats, stopped and restarted, against their batch forms."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

import sqlcheck
from eavshift.jobs import streams as S
from eavshift.sources.tables import ATTRIBUTES, ID_MAP, load_inputs, table_path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(table_file: str, landing: str, pieces: int, seed: int) -> list[str]:
    """Cut a table into shuffled chunks plus a chunk of re-sent rows; return the chunk files."""
    table = pq.read_table(table_file)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    step = max(1, len(order) // pieces)
    chunks = [order[i:i + step] for i in range(0, len(order), step)]
    chunks.insert(len(chunks) // 2, order[: max(1, len(order) // 5)])   # repeated deliveries
    os.makedirs(landing, exist_ok=True)
    files = []
    for n, idx in enumerate(chunks):
        path = f"{landing}/part-{n:04d}.parquet"
        files.append((path, table.take(idx)))
    return files


def _feed(files, upto):
    for path, tab in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(tab, path)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_latest_attributes_stream_matches_sql(spark, odd, tmp_path):
    inputs = load_inputs(spark, odd)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "run")
    files = _land(table_path(odd, ATTRIBUTES), landing, pieces=5, seed=11)
    _feed(files, 2)
    S.run_attribute_state(spark, landing, inputs.fields, out, files_per_batch=1)
    _feed(files, len(files))
    S.run_attribute_state(spark, landing, inputs.fields, out)
    ok, msg = sqlcheck.compare(S.latest_values_view(spark, out, inputs), odd, S.LATEST_VALUES_SQL)
    assert ok, msg


def test_change_counts_stream_matches_sql(spark, odd, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "run")
    files = _land(table_path(odd, ATTRIBUTES), landing, pieces=4, seed=3)
    _feed(files, 2)
    S.run_change_counts(spark, landing, out, files_per_batch=1)
    _feed(files, len(files))
    S.run_change_counts(spark, landing, out, files_per_batch=1)
    ok, msg = sqlcheck.compare(S.change_counts_view(spark, out), odd, S.HOURLY_CHANGES_SQL)
    assert ok, msg


def test_unknown_field_alerts_once_across_restarts(spark, odd, tmp_path):
    inputs = load_inputs(spark, odd)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "run")
    files = _land(table_path(odd, ATTRIBUTES), landing, pieces=4, seed=5)
    _feed(files, 3)
    S.run_unknown_field_alerts(spark, landing, inputs.fields, out, files_per_batch=1)
    _feed(files, len(files))
    S.run_unknown_field_alerts(spark, landing, inputs.fields, out, files_per_batch=1)
    got = S.quarantined_view(spark, out)
    assert got.count() == got.distinct().count()
    ok, msg = sqlcheck.compare(got, odd, S.UNDECODABLE_CHANGES_SQL)
    assert ok, msg
