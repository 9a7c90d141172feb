"""Targets, the subset-sum fit and the mix of made-up documents."""

from __future__ import annotations

import random
from itertools import product

import pytest

from eavshift.llm.mixing import fit, mix_sources, repeats, targets


def test_targets_share_out_everything_within_the_limit():
    assert targets([80, 10, 10], [5, 2, 1], 3) == pytest.approx([60 * 5 / 6 + 0, 30, 20 * 0.5], abs=15)
    got = targets([1000, 10, 10, 0, 500], [5, 2, 1], 3)
    assert sum(got) == pytest.approx(1520)
    assert all(t <= 3 * s for t, s in zip(got, [1000, 10, 10, 0, 500]))


def test_fit_is_the_best_subset_sum_of_what_is_left():
    rnd = random.Random(3)
    for _ in range(60):
        lengths = sorted(rnd.sample(range(1, 30), 3))
        counts = [rnd.randint(1, 3) for _ in lengths]
        budget = rnd.randint(0, sum(n * c for n, c in zip(lengths, counts)))
        take = fit(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(take, counts))
        got = sum(n * t for n, t in zip(lengths, take))
        sums = {sum(n * t for n, t in zip(lengths, x)) for x in product(*[range(c + 1) for c in counts])}
        assert got == max(s for s in sums if s <= budget)


def test_few_documents_are_repeated_unevenly_to_come_near_the_budget():
    rnd = random.Random(4)
    for _ in range(80):
        lengths = sorted(rnd.sample(range(5, 90), 3))
        counts = [rnd.randint(1, 2) for _ in lengths]
        budget = rnd.randint(1, 3 * sum(n * c for n, c in zip(lengths, counts)))
        take = repeats(lengths, counts, budget, 3)
        assert all(0 <= t <= 3 * c for t, c in zip(take, counts))
        sums = {sum(n * t for n, t in zip(lengths, x)) for x in product(*[range(3 * c + 1) for c in counts])}
        best = max(s for s in sums if s <= budget)
        assert best - 0.005 * budget <= sum(n * t for n, t in zip(lengths, take)) <= budget
    assert repeats([10, 20], [100, 100], 4500, 3) == [x + 100 for x in fit([10, 20], [100, 100], 1500)]


def test_mix_meets_targets_and_repeats(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join(["w"] * rnd.choice([1, 3, 20, 50, 70])), rnd.choice(["a", "a", "a", "b", "é", None]), 0)
            for i in range(600)] + [(600, None, "b", 0), (601, "", None, 0), (602, None, "only nulls", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"]
        by.setdefault(r["source"], [r["target"], 0, r["source_size"], 0])
        by[r["source"]][1] += r["taken"]
        by[r["source"]][3] += r["size"]
    for target, taken, stated, size in by.values():
        assert stated == size and abs(taken - target) <= 2
    again = {r["doc_id"]: r["taken"] for r in mix_sources(df.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}
    assert mix_sources(df.limit(0)).count() == 0


def test_rows_without_id_and_a_column_of_any_name(spark):
    rows = [(None, f"w{i} " * (i % 7 + 1), "ab"[i % 2], i) for i in range(400)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, rounds int")).collect()
    assert len(got) == 400 and {r["rounds"] for r in got} == set(range(400))
    for name in "ab":
        of = [r for r in got if r["source"] == name]
        assert sum(r["taken"] for r in of) == pytest.approx(of[0]["target"], rel=0.05)


def test_the_table_of_sources_needs_no_python_workers(spark, capsys):
    docs = spark.range(40).selectExpr("id as doc_id", "repeat('word ', int(id % 7)) as text", "if(id % 3 = 0, null, string(id % 3)) as source")
    mixed = mix_sources(docs)
    mixed.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert mixed.count() == 40
    assert mix_sources(docs.limit(0)).count() == 0
