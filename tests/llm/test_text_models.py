"""Decontamination, quality, language, language-model scores, fingerprints and the pipeline on made-up texts."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eavshift.llm import backoff, decontaminate, language
from eavshift.llm.backoff import BACKOFF, score_texts
from eavshift.llm.decontaminate import find_leaks
from eavshift.llm.fingerprint import add_fingerprint, containment, distinct_shingles, merge, resemblance
from eavshift.llm.language import identify_language, learn_languages
from eavshift.llm.quality import fit_quality, measure, score_quality
from eavshift.llm.text import chunks, utf8, words
from eavshift.workspace import written

EN = "the and that with from this have were which their would there about could other".split()
DE = "der und die nicht auch eine sich werden nach über könnte durch schon immer gegen".split()


def _prose(rnd, words, n):
    return " ".join(rnd.choice(words) + rnd.choice(["", "er", "en"]) for _ in range(n))


def test_leaks_with_few_edits_are_found_and_clean_texts_are_not(spark):
    rnd = random.Random(1)
    letters = "abcdefghij klmno"
    items = [(i, "".join(rnd.choices(letters, k=k))) for i, k in enumerate([90, 200, 390, 1000])]
    around = lambda: "".join(rnd.choices(letters, k=300))
    docs = [(None, []), ("", []), (around() * 3, [])]
    for item, text in items:
        docs += [(text, [item]), ("É" + around() + text.upper() + around(), [item])]
        changed = list(text)
        for at in rnd.sample(range(len(text)), len(text) // 30):
            changed[at] = rnd.choice(["#", "", "##"])
        docs.append((around() + "".join(changed), [item]))
        docs.append((around() + "".join(c if i % 6 else "#" for i, c in enumerate(text)), []))
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(docs)], "doc_id int, text string, leaks string")
    benchmark = spark.createDataFrame([*items, (None, "x" * 50), (9, None), (10, "short")], "item_id long, text string")
    got = find_leaks(df, benchmark).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r["leaks"]] for r in got] == [want for _, want in docs]
    assert got[4]["leaks"][0]["start"] == 301 and got[4]["leaks"][0]["edits"] == 0
    assert [r["leaks"] for r in find_leaks(df, benchmark.limit(0)).collect()] == [[]] * len(docs)


def test_quoted_parts_of_an_item_are_leaks_wherever_they_begin(spark):
    rnd = random.Random(7)
    letters = "abcdefghij klmno"
    draw = lambda k: "".join(rnd.choices(letters, k=k))
    items = [(1, draw(600)), (2, draw(390)), (3, draw(201))]
    parts = [(1, 100, 500), (1, 400, 600), (2, 0, 200), (2, 97, 297), (2, 190, 390), (3, 1, 201)]
    docs, want = [], []
    for item, start, end in parts:
        quote = dict(items)[item][start:end]
        edited = "".join("#" if i % 20 == 7 else c for i, c in enumerate(quote))
        docs += [draw(150) + quote + draw(150), edited + draw(99), draw(99) + quote[:140] + draw(99)]
        want += [[item], [item], []]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string")
    got = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r["leaks"]] for r in got] == want


def test_blocks_of_a_large_benchmark_find_what_one_index_finds(spark, monkeypatch):
    rnd = random.Random(11)
    items = [(i, _prose(rnd, EN, rnd.choice([3, 20, 40, 120]))) for i in range(60)] + [(7, _prose(rnd, DE, 30)), (61, "")]
    texts = [None, "", "x", *(_prose(rnd, EN, 30) + " " + " ".join(rnd.choice(items)[1] for _ in range(rnd.randint(0, 3)))
                              for _ in range(60))]
    texts += texts[3:9] + [_prose(rnd, EN, 50_000) + items[1][1]]  # repeated rows and one very long text
    df = spark.createDataFrame([(i % 50, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, key string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda leaks: Counter((r["doc_id"], r["text"], r["key"], str(r["leaks"])) for r in leaks.collect())
    one = found(find_leaks(df, benchmark))
    for _, text, _, leaks in one:  # every item that stands whole in a text is found there
        assert all(f"item_id={item}," in leaks for item, own in items if own and own in (text or ""))
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 5000)
    many = find_leaks(df, benchmark)
    assert found(many) == one
    assert "MapInArrow" not in many._jdf.queryExecution().executedPlan().toString()
    assert find_leaks(df.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Oslo"), (2, "42"), (3, "is it?"), (4, "..."), (5, "a"), (6, "oslo"), (7, " ")]
    texts = ["In OSLO.", "Oslonian 142 and 420", "42", "This is it? ...", "is it", None, "Ü42, 42a 42"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [[(x["item_id"], x["start"], x["end"]) for x in r["leaks"]] for r in got] == [
        [(1, 3, 7), (6, 3, 7)], [], [(2, 0, 2)], [(3, 5, 11)], [], [], [(2, 9, 11)]]


def test_quality_is_learned_on_held_out_texts(spark):
    rnd = random.Random(2)
    junk = lambda n: rnd.choice([_prose(rnd, EN, n).upper() + "!!", "of " * n, " | ".join(_prose(rnd, EN, n).split())])
    rows = [(junk(60) if i % 3 == 0 else _prose(rnd, EN, rnd.randint(5, 90)), int(i % 3 > 0)) for i in range(400)]
    train = measure(spark.createDataFrame([*rows[:300], (None, 1), ("x", None)], "text string, quality int"))
    test = measure(spark.createDataFrame([*rows[300:], (None, None), ("", None)], "text string, quality int"))
    got = score_quality(test, fit_quality(train)).collect()
    assert len(got) == 102 and all(0 <= r["score"] <= 1 for r in got)
    assert sum((r["score"] >= 0.7) == bool(r["quality"]) for r in got[:100]) >= 97
    assert fit_quality(train.limit(0)) is None
    assert {r["score"] for r in score_quality(test, None).collect()} == {0.5}


def test_languages_of_held_out_and_odd_texts(spark):
    rnd = random.Random(3)
    rows = [(_prose(rnd, (EN, DE)[i % 2], rnd.randint(3, 120)), ("en", "de")[i % 2]) for i in range(300)]
    model = learn_languages(spark.createDataFrame([*rows[:200], (None, "en"), ("x", None)], "text string, lang string"))
    odd = [(None, "und"), ("", "und"), ("12 34 !!", "und")]
    got = identify_language(spark.createDataFrame([*rows[200:], *odd], "text string, lang string"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 101
    assert [r["lang_pred"] for r in got[-3:]] == ["und"] * 3
    # a text that switches language: neither has all of it
    mixed = spark.createDataFrame([(_prose(rnd, EN, 60) + " " + _prose(rnd, DE, 40),)], "text string")
    row = identify_language(mixed, model).first()
    assert row["lang_pred"] == "en" and 0.5 < row["score"] < 0.75


def test_tagging_many_texts_takes_bounded_memory():
    rnd = random.Random(8)
    model = language.fit_tagger([(_prose(rnd, words, 40), name) for words, name in ((EN, "en"), (DE, "de")) for _ in range(50)])
    batch = pa.RecordBatch.from_pydict({"text": [_prose(rnd, EN, 200) for _ in range(1500)]})
    tracemalloc.start()
    for part in chunks(batch, "text", language.CHUNK):
        words = language.Words.of(part["text"])
        model.chances(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 << 20


def test_hashing_words_takes_little_memory_and_does_not_depend_on_their_place():
    texts = pa.array([" ".join(f"w{i * j % 5003}" for i in range(9000)) for j in range(1, 21)])
    data, first = utf8(texts)
    tracemalloc.start()
    hashes, at = words(data, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 14 * len(data)
    for i in (0, 7, 19):
        assert (hashes[at[i]:at[i + 1]] == words(*utf8(texts[i:i + 1]))[0]).all()


@pytest.mark.parametrize("order", [2, 3])
def test_backoff_scores_equal_a_plain_count(spark, order):
    rnd = random.Random(4)
    rows = [(i, _prose(rnd, EN, rnd.randint(0, 30))) for i in range(80)] + [(80, None), (80, "the the the"), (80, "the the the")]
    texts = [(t or "").split() for _, t in rows]
    grams = lambda t: Counter(tuple(t[i:i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
    corpus, want = sum(map(grams, texts), Counter()), []
    total = sum(map(len, texts))
    for (doc_id, _), t in zip(rows, texts):
        others, score = corpus - grams(t), 0.0

        def share(i, n):
            if n == 1:
                return max(others[t[i],], 1) / total
            seen = others[tuple(t[i - n + 1:i + 1])] if i >= n - 1 else 0
            return seen / max(others[tuple(t[i - n + 1:i])], 1) if seen else BACKOFF * share(i, n - 1)

        score = sum(min(0, math.log(share(i, order))) for i in range(len(t)))
        want.append((doc_id, len(t), round(score, 6)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted((r[0], r[1], round(r[2], 6)) for r in score_texts(df, order).collect()) == sorted(want)
    assert score_texts(df.limit(0)).count() == 0


def test_words_of_a_block_are_stored_in_few_values(spark, monkeypatch):
    made = {}

    def noted(df, name, **more):
        made[name] = dict(df.dtypes)
        return written(df, name, **more)

    monkeypatch.setattr(backoff, "written", noted)
    texts = spark.createDataFrame([(1, "the cat the cat"), (2, "the cat")], "doc_id long, text string")
    assert score_texts(texts).count() == 2
    assert [made["lm-blocks"][name] for name in ("known", "numbers", "first")] == ["binary"] * 3  # not a value for each word


def test_blocks_and_ngrams_are_shuffled_once_each(spark, monkeypatch):
    plans = []

    def noted(df, name, **more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, name, **more)

    monkeypatch.setattr(backoff, "written", noted)
    texts = spark.createDataFrame([(1, "the cat the cat"), (2, "the cat")], "doc_id long, text string")
    assert score_texts(texts).count() == 2
    counted = 1 + backoff.PARTS  # single words, and the parts of the longer n-grams
    assert sum(plan.count("Exchange ") for plan in plans) == counted + 2  # the blocks meet their totals


def test_texts_without_words_score_nothing(spark):
    empty = spark.createDataFrame([(1, None), (2, ""), (2, " ")], "doc_id long, text string")
    assert sorted(map(tuple, score_texts(empty).collect())) == [(1, 0, 0.0, None), (2, 0, 0.0, None), (2, 0, 0.0, None)]


def test_rare_words_keep_their_own_counts_in_a_large_vocabulary(spark):
    # made-up words: 70,000 that occur twice, then a pair seen in two documents and one seen nowhere else
    filler = " ".join(f"w{i}" for i in range(70_000))
    rows = [(0, filler), (1, filler), (2, "zig zag"), (3, "zig zag"), (4, "qux quux")]
    got = {r["doc_id"]: r["log_score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    alone = math.log(BACKOFF / 140_006)
    assert got[2] == got[3] == pytest.approx(alone)  # the pair is certain after its first word
    assert got[4] == pytest.approx(2 * alone)


def test_each_pair_is_counted_in_one_part_only():
    hashes = np.random.RandomState(1).randint(0, 2**62, 4000).astype(np.uint64)
    parts = [backoff._grams(hashes, np.array([0, 1000, 4000]), 2, part)[0] for part in range(backoff.PARTS)]
    assert len(np.unique(np.concatenate(parts))) == sum(map(len, parts)) == 3998
    assert max(map(len, parts)) < 1200


def test_fingerprints_estimate_set_relations(spark):
    words = [f"w{i}" for i in range(3000)]
    a, b, part = " ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:500])
    df = spark.createDataFrame([(a, b, part, None, " \t")], "a string, b string, part string, none string, blank string")
    for c in df.columns:
        df = add_fingerprint(df, c, f"f_{c}", k=256)
    f = {c: F.col(f"f_{c}") for c in ("a", "b", "part", "none", "blank")}
    near, inside, count, same, empty = df.select(
        resemblance(f["a"], f["b"], 256), containment(f["part"], f["a"], 256), distinct_shingles(f["a"], 256),
        merge(f["part"], f["a"], 256) == f["a"], resemblance(f["none"], f["blank"], 256)).first()
    assert near == pytest.approx(996 / 2996, abs=0.12) and inside == pytest.approx(1, abs=0.25)
    assert count == pytest.approx(1996, rel=0.25) and same and empty == 1.0


def test_pipeline_stages_take_effect(spark, tmp_path):
    rnd = random.Random(6)
    question = _prose(rnd, EN, 30)
    texts = [(_prose(rnd, (EN, DE)[i % 2], 80), ("en", "de")[i % 2]) for i in range(60)]
    texts += [(texts[0][0] + " again", "en"), ("123 456", "en"), (None, None), (_prose(rnd, EN, 40) + " " + question, "en"),
              (_prose(rnd, EN, 40) + " write to someone@example.com", "en")]
    rows = [(i, t, lang, f"s{i % 3}", len(t or "")) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(range(65)) - set(left[0]) == {61, 62}
    assert set(left[0]) - set(left[1]) == {60} and set(left[1]) - set(left[2]) == {63}
    assert set(left[3]) == set(left[2]) and left[3][64].endswith("write to <email>")
    assert corpus_pipeline.run(spark, str(tmp_path)).where("taken > 0").count() > 0


def test_language_stage_keeps_mixed_and_unlabelled_texts(spark):
    rnd = random.Random(8)
    third = "los las una para como pero más este entre cuando muy sin sobre también hasta".split()
    langs = {"en": EN, "de": DE, "es": third}
    rows = [(i, _prose(rnd, langs[lang], 40), lang) for i, lang in enumerate([*langs] * 40)]
    rows += [(200, " ".join(_prose(rnd, words, 30) for words in langs.values()), None), (201, "12 + 34", "en"), (202, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_written_language(spark, docs, "").collect()}
    assert set(left) == {*range(120), 200} and left[200] in langs
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_written_language(spark, bare, "").collect()
    assert {r["doc_id"] for r in kept} == set(left) and {r["lang"] for r in kept} == {None}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rnd = random.Random(9)
    a, b, c, d = (_prose(rnd, EN + DE, 60) for _ in range(4))
    rows = [(1, a), (2, a + " again"), (2, b), (3, c), (3, d), (3, d), (None, c), (None, "x " + b), (None, "y z"), (None, "y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert {tuple(r) for r in got} == {(1, a), (2, b), (3, c), (3, d), (None, "y z")} and len(got) == 5


def test_rare_languages_are_learned_from_many_partitions(spark):
    rnd = random.Random(10)
    third = "los las una para como pero más este entre cuando muy sin sobre también hasta".split()
    rows = [(_prose(rnd, EN, 8), "en") for _ in range(15_000)] + [("the same text " * 9, "en")] * 5000
    rows += [(_prose(rnd, third, 60), "es") for _ in range(3)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(40))
    tests = spark.createDataFrame([(_prose(rnd, third, 30),), (_prose(rnd, EN, 30),)], "text string")
    assert [r["lang_pred"] for r in identify_language(tests, model).collect()] == ["es", "en"]
