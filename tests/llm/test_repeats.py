"""Removal of repeated byte strings against a count of all strings, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eavshift.llm import repeats
from eavshift.llm.repeats import remove_repeats


def _expected(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    for doc_id, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc_id, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)


def _texts(seed):
    rnd = random.Random(seed)
    prose = lambda n: "".join(rnd.choices("abcdefg é\n", k=n))
    passages = [prose(n) for n in (60, 190, 199, 200, 201, 230, 700)]
    texts = [None, "", "x", "a" * 199, "b" * 200, "c" * 201, "ab" * 500, prose(200), passages[3], passages[3]]
    for _ in range(60):
        texts.append("".join(rnd.choice([prose(rnd.randint(0, 300)), rnd.choice(passages)]) for _ in range(rnd.randint(1, 6))))
    for base in rnd.sample(texts[10:], 12):  # copies, some with one changed character
        for _ in range(rnd.randint(1, 4)):
            at = rnd.randrange(len(base) + 1)
            texts.append(base[:at] + rnd.choice(["", "#", "##"]) + base[at:])
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,shares", [(1, 10_000), (2, 30)])  # with few shares, most strings are shuffled
def test_removed_bytes_equal_those_of_a_full_count(spark, monkeypatch, seed, shares):
    monkeypatch.setattr(repeats, "SHARES", shares)
    rows = _texts(seed)
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(3)
    got = {r[0]: (*r[:4], bytes(r[4])) for r in remove_repeats(df).collect()}
    for want in _expected(rows, 200):
        assert got[want[0]] == want


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "x" * 50 + "y" * 200), (1, "x" * 50 + "y" * 200), (None, None)], "doc_id long, text string")
    got = sorted((r["n_bytes"], r["n_removed"]) for r in remove_repeats(df).collect())
    assert got == [(0, 0), (250, 250), (250, 250)]
    assert remove_repeats(df.limit(0)).count() == 0
