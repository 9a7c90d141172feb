"""The n-gram join against all pairs compared one by one, on made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from eavshift.llm.ngram_join import _repeated, similar_groups


def _sets(rows, size):
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield doc_id, {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def _expected(rows, size, percent):
    sets = list(_sets(rows, size))
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((d, len(s), least[g]) for g, (d, s) in zip(group, sets))


def _corpus(seed):
    """Copies with zero to many changed words, a passage that all share, short, empty and odd texts."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rnd.choices(vocabulary, k=25))
    texts = [None, "", " \t\n ", "one", "One ", "one two", "one two three four", "ONE two three four", "é É", "É é"]
    for size in (30, 60, 200):
        for _ in range(6):
            base = rnd.choices(vocabulary, k=size)
            for _ in range(rnd.randint(1, 12)):
                copy = list(base)
                for _ in range(rnd.choice([0, 1, 1, 2, 3, size // 20])):
                    copy[rnd.randrange(size)] = rnd.choice(vocabulary)
                texts.append(rnd.choice(["", passage + " "]) + " ".join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = _corpus(size)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(3)
    assert sorted(map(tuple, similar_groups(df, size, percent).collect())) == _expected(rows, size, percent)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "a b c d e f g"
    rows = [(3, text), (3, text), (2, text), (None, text), (None, None), (5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_groups(df, 5, 80).collect()), key=str)
    assert got == sorted([(3, 3, 2), (3, 3, 2), (2, 3, 2), (None, 3, 2), (None, 0, None), (5, 0, 5)], key=str)
    assert similar_groups(df.limit(0)).count() == 0


def test_counting_repeated_ngrams_takes_little_more_than_one_copy_of_them():
    rnd = np.random.RandomState(5)
    sets = [np.unique(np.r_[rnd.randint(0, 2000, 50), rnd.randint(0, 2**62, 5000)]).astype(np.uint64) for _ in range(200)]
    counts = Counter(int(g) for s in sets for g in s)
    tracemalloc.start()
    for least in (2, 5):
        grams, n = _repeated(sets, least)
        assert dict(zip(grams.tolist(), n.tolist())) == {g: n for g, n in counts.items() if n >= least}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * sum(s.nbytes for s in sets)
    assert [len(x) for x in _repeated([], 2)] == [0, 0]
