"""Spelling variants: words that differ from a much more frequent one by a single character.

Each word, ended by a mark, is written in all its rotations. Where one
character is put last and left away, what remains is the beginning that all
words share that differ only there, and it is the whole rotation of the word
that lacks the character. Sorted together, neighbours so stand side by side. A
group has at most one word for each character of the alphabet, however
many words there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.llm.text import chunks
from eavshift.workspace import cleared, written

WORD_CHARS = 7
TIMES = 10
LETTER = rb"(?:[a-z]|\xc3[\x80-\xbf])"  # lower-cased A-Z, and U+00C0 to U+00FF, as UTF-8


def count_words(docs: DataFrame, least_chars: int = WORD_CHARS, least: int = 2) -> DataFrame:
    """(word, n) for the words of ``docs(text)`` with so many characters and occurrences; A-Z count as a-z."""
    pattern = re.compile(LETTER + b"{%d,}" % least_chars)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for part in chunks(batch, "text"):
                for text in part["text"].cast(pa.binary()).to_pylist():
                    found.update(pattern.findall((text or b"").lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each of the distinct ``words(word, n)`` that has a near one.

    Two words are near if one character is inserted, deleted or replaced
    between them. best is the near word of the largest n, the first in
    code-point order among equals, as (rank, word) with rank = -n.
    """
    rotations = F.expr("""concat(
        transform(sequence(0, length(word)), i -> struct(
            concat(substring(word, i + 1), '$', substring(word, 1, i)) as key, true as whole, true as first)),
        transform(sequence(0, length(word) - 1), i -> struct(
            concat(substring(word, i + 2), '$', substring(word, 1, i)) as key, false as whole,
            i = 0 or substring(word, i, 1) <> substring(word, i + 1, 1) as first)))""")
    # a letter taken out of a run of equal ones gives the same word wherever it stood; only the first counts there
    groups = (
        words.where("word <> ''").select("word", (-F.col("n")).alias("rank"), F.explode(rotations).alias("r"))
        .groupBy("r.key").agg(F.collect_list(F.struct("rank", "word", "r.whole", "r.first")).alias("side"))
        .where("size(side) > 1")
    )
    return (
        groups.select(F.expr("""inline(transform(side, w -> struct(w.word as word, transform(
            filter(side, o -> o.word <> w.word and (not (w.whole or o.whole) or (w.first and o.first))),
            o -> struct(o.rank, o.word)) as near)))"""))
        .where("size(near) > 0")
        .groupBy("word").agg(F.sum(F.size("near").cast("long")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    )


def spelling_variants(docs: DataFrame, least_chars: int = WORD_CHARS, times: int = TIMES) -> DataFrame:
    """Every repeated word of ``docs(text)`` with the form it is probably a variant of.

    Returns word, form, root, n, n_near and form_n. form is the near word of
    the largest n, if it occurs at least ``times`` as often, else null. root is
    where the forms lead to from the word, itself if it has none. n counts the
    occurrences in all texts, n_near the near words. Null texts have no words;
    repeated rows count. Other columns are ignored.
    """
    with cleared(docs.sparkSession):
        words = written(count_words(docs, least_chars), "words")
        formed = F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best"))
        found = written(words.join(neighbours(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), formed.alias("form")), "word-forms")
        leads = found.where("form is not null").select("word", F.col("form.word").alias("root"))
        most = found.agg(F.max("n")).first()[0] or 1
        steps = math.log(most, times) + 1  # each form is so many times as frequent as the one before it
        for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
            further = leads.select(F.col("word").alias("root"), F.col("root").alias("further"))
            leads = written(leads.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
        return written(found.join(leads, "word", "left").select(
            "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
            (-F.col("form.rank")).alias("form_n")), "spelling-variants", result=True)
