"""Order-dependent and iterative operators against plain-Python versions on small made-up rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eavshift.operators import resolve
from eavshift.operators.graph import components
from eavshift.operators.progress import running_sum, skip_first
from eavshift.operators.replay import storage_position
from eavshift.operators.sequence import next_order, prior_max


def _rows(seed: int):
    """Made-up (key, order, value) rows: one hot key with most rows, a few small keys, some null values."""
    rnd = random.Random(seed)
    rows = []
    for key, n in [(1, 60), (2, 5), (3, 1), (4, 9)]:
        for order in rnd.sample(range(-50, 400), n):
            value = None if rnd.random() < 0.1 else rnd.randint(0, 1000)
            rows.append((key, order, value))
    return rows


@pytest.mark.parametrize("base", [2, 3, 1024])
def test_prior_max_and_next_order(spark, base):
    rows = _rows(base)
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got_prior = {(r["k"], r["o"]): r["pm"] for r in prior_max(df, ["k"], "o", "v", "pm", base=base).collect()}
    got_next = {(r["k"], r["o"]): r["nx"] for r in next_order(df, ["k"], "o", "nx", base=base).collect()}
    for k, o, _ in rows:
        earlier = [v for k2, o2, v in rows if k2 == k and o2 < o and v is not None]
        later = [o2 for k2, o2, _ in rows if k2 == k and o2 > o]
        assert got_prior[(k, o)] == (max(earlier) if earlier else None)
        assert got_next[(k, o)] == (min(later) if later else None)


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_running_sum(spark, block):
    rnd = random.Random(block)
    rows = [(b, rnd.randint(0, 9)) for b in rnd.sample(range(0, 40), 25)]
    df = spark.createDataFrame(rows, "b long, n long")
    got = {r["b"]: r["run"] for r in running_sum(df, "b", "n", "run", block=block).collect()}
    for b, _ in rows:
        assert got[b] == sum(n for b2, n in rows if b2 <= b)


@pytest.mark.parametrize("n", [0, 1, 7, 30, 31, 100])
def test_skip_first_over_several_partitions(spark, n):
    rnd = random.Random(n)
    rows = [(rnd.randint(0, 5), rnd.choice(["a", "b", None])) for _ in range(31)]
    df = spark.createDataFrame(rows, "x long, y string").repartition(5)
    got = sorted((tuple(r) for r in skip_first(df, [F.col("x"), F.col("y").asc_nulls_first()], n).collect()),
                 key=lambda t: (t[0], t[1] is not None, t[1] or ""))
    want = sorted(rows, key=lambda t: (t[0], t[1] is not None, t[1] or ""))[n:]
    assert got == want


def test_components_against_union_find(spark):
    # stars, a pair, a self-link, repeated and reversed edges
    edges = [(20, 25), (21, 25), (25, 22), (22, 25), (30, 30), (41, 40), (41, 40), (7, 22)]
    # a 300-node chain whose smallest id is at one end while the others descend away from it
    chain = [1000, *range(1300, 1001, -1)]
    edges += list(zip(chain, chain[1:]))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    want = {x: find(x) for x in parent}
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["label"] for r in got.collect()} == want


def test_storage_position_follows_files_then_rows(spark, tmp_path):
    folder = tmp_path / "t.parquet"
    folder.mkdir()
    pq.write_table(pa.table({"v": ["c", "a", "b"]}), folder / "part-0.parquet")
    pq.write_table(pa.table({"v": ["z", "y"]}), folder / "part-1.parquet")
    got = {r["v"]: r["_pos"] for r in storage_position(spark.read.parquet(str(folder))).collect()}
    assert got == {"c": 0, "a": 1, "b": 2, "z": 3, "y": 4}


def test_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(resolve, "ROWS_PER_TASK", 10)
    parts = resolve.in_small_parts(spark.range(3000), "id")
    assert parts.rdd.getNumPartitions() == 301 and parts.distinct().count() == 3000
