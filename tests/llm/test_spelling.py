"""Spelling variants against a comparison of all words with all, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from eavshift.llm.spelling import spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts: list[str | None], least_chars: int, times: int) -> list[tuple]:
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= least_chars)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((-counts[o], o) for o in counts if _near(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= times * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def _check(spark, texts, least_chars, times):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling_variants(df, least_chars, times)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == plain_variants(texts, least_chars, times)


def test_variants_equal_a_comparison_of_all_words(spark):
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abé", k=rnd.randint(2, 6))) for _ in range(150)]
    texts = [" ".join(rnd.choices(words, [2.0 ** -(i % 12) for i in range(150)], k=60)) for _ in range(40)]
    _check(spark, [*texts, None, "", "×÷ÿ ×÷ÿ Ab,aB;É É", texts[0], "aab " * 50_000], 2, 3)


def test_chains_of_forms_and_odd_tables(spark):
    chain = ["straight", "straigth", "straigt", "stroight", "strxight", "strxigh"]
    texts = [" ".join([w] * 3 ** (7 - i)) for i, w in enumerate(["straight", "straighe", "straighe"[:-1] + "x", "strajghx", "sprajghx"])]
    _check(spark, [*texts, " ".join(chain * 2)], 7, 3)
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("short words",)], "text string")).count() == 0
