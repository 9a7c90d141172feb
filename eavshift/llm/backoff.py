"""Language-model scores of documents by stupid backoff, with counts from the corpus itself.

Documents are taken together in blocks. Each block gives one row for every
n-gram it holds, under a 64-bit hash, and these rows are summed by n-gram over
the corpus, a range of hashes at a time. A block's sums are listed in the order
of the hashes, so they go back to the block without the n-grams.
Longer n-grams are taken in parts, by the words in them, and a part's shuffle
files go before the next begins. When all sums are known, each block is read
once and its documents are scored. A document never vouches for itself: its own
occurrences are taken off every count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.llm.text import chunks, mix, utf8, words
from eavshift.workspace import cleared, settings, written

ORDER = 2  # words in the longest n-grams counted
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20  # text whose n-grams are counted together first
PARTS = 4  # that longer n-grams are counted in, one after the other, to shuffle fewer at once
RANGES = 16  # of hashes in a partition, whose n-grams are summed together
ROWS = 1 << 18  # of a record batch
_STEP = np.uint64(0xD1342543DE82EF95)


def _grams(hashes: np.ndarray, first: np.ndarray, order: int, part: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The n-grams of two words and more that one part of the scores needs, from the words' hashes.

    A part scores the words that follow a word of its own. It needs the
    n-grams that end there, and the shorter ones that end one word before.
    Returns the distinct hashes in order, for each length the places of the
    words that end an n-gram with the distinct one each ends, and the number
    of times each distinct one occurs.
    """
    within = _within(first)
    mine = hashes % np.uint64(PARTS) == part
    longer, places, grams = hashes, [], []
    for n in range(1, order):
        rolled = np.zeros_like(hashes)
        rolled[1:] = mix(longer[:-1] * _STEP + hashes[1:])
        longer, needed = rolled, within >= n
        needed[1:] &= mine[:-1] | mine[1:] if n < order - 1 else mine[:-1]
        places.append(np.flatnonzero(needed))
        grams.append(longer[places[-1]])
    distinct, which, own = np.unique(np.concatenate([hashes[:0], *grams]).view(np.int64), return_inverse=True, return_counts=True)
    return distinct, list(zip(places, np.split(which, np.cumsum([len(at) for at in places])[:-1]))), own


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and which of them each entry is. Only the distinct ones are sorted."""
    found = pa.array(values).dictionary_encode()
    distinct = found.dictionary.to_numpy()
    order = np.argsort(distinct)
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    return distinct[order], number[found.indices.to_numpy()]


def _within(first: np.ndarray) -> np.ndarray:
    """How many words of its text stand before each word."""
    return np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


def _block(table: pa.Table | pa.RecordBatch, row: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a block's distinct words, which of them stands at each place, and where each text's words start, with the end last."""
    known, numbers, first = (
        np.frombuffer(table[c][row].as_buffer(), kind) for c, kind in (("known", np.uint64), ("numbers", np.int32), ("first", np.int32)))
    return known, numbers, first.astype(np.int64)


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every row of ``docs(doc_id, text)``.

    log_score sums the natural logarithm of each word's score: the share of
    the occurrences of the ``order`` - 1 words before it that this word follows
    or, where no other document has that n-gram or fewer words stand before,
    BACKOFF times its score after one word less; at last its share of the corpus. A count that only this
    document adds to is taken as 1. A text without words, or a null one,
    scores 0 and has a null mean. Repeated rows count as different documents.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    with cleared(spark), settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        return written(_scores(docs.select("doc_id", "text"), order), "lm-scores", result=True)


def _scores(docs: DataFrame, order: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in chunks(batch, "text", BLOCK_BYTES):
                found = [words(*utf8(part["text"])) for part in chunks(block, "text")]
                known, numbers = _numbered(np.concatenate([hashes for hashes, _ in found]).view(np.int64))
                first = np.r_[0, np.cumsum(np.concatenate([np.diff(starts) for _, starts in found]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block["doc_id"]), pa.array([len(numbers)]),
                     *[pa.array([values.tobytes()], pa.binary()) for values in (first.astype(np.int32), known, numbers)]],
                    ["ids", "n", "first", "known", "numbers"])

    blocks = written(
        docs.mapInArrow(encode, f"ids array<{id_type}>, n long, first binary, known binary, numbers binary")
        .withColumn("block", F.monotonically_increasing_id()), "lm-blocks")
    total = blocks.agg(F.sum("n")).first()[0] or 0

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch["block"].to_pylist()):
                known, numbers, _ = _block(batch, row)
                yield from _rows(block=np.full(len(known), block), gram=known.view(np.int64), own=np.bincount(numbers, minlength=len(known)))

    def explode_grams(part: int):
        def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, block in enumerate(batch["block"].to_pylist()):
                    known, numbers, first = _block(batch, row)
                    distinct, _, own = _grams(known[numbers], first, order, part)
                    yield from _rows(block=np.full(len(distinct), block), gram=distinct, own=own)
        return explode

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        known, numbers, first = _block(block)
        hashes, n = known[numbers], np.diff(first)
        text = np.repeat(np.arange(len(n)), n)
        sums = {part: counts.filter(pc.equal(counts["part"], part)).sort_by("range")["totals"] for part in range(-1, PARTS)}
        sums = {part: np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy() for c in lists.chunks]]) for part, lists in sums.items()}
        single = sums[-1][numbers] - _own(text, numbers)

        def score_part(part: int) -> np.ndarray:
            _, ends, _ = _grams(hashes, first, order, part)
            shorter, value = single, np.maximum(single, 1) / max(total, 1)
            for at, end in ends:
                other = np.zeros(len(text), np.int64)
                other[at] = sums[part][end] - _own(text[at], end)
                value *= BACKOFF
                at = at[other[at] > 0]
                value[at] = other[at] / np.maximum(shorter[at - 1], 1)
                shorter = other
            scored = np.roll(hashes, 1) % np.uint64(PARTS) == part
            scored[first[:-1][n > 0]] = part == 0
            return np.bincount(text[scored], np.minimum(np.log(value[scored]), 0), len(n)).astype(float)

        scores = np.sort([score_part(part) for part in range(PARTS)], axis=0)
        return pa.table({"doc_id": block["ids"][0].values, "n_words": n, "log_score": sum(scores)})

    with settings(docs.sparkSession, {"spark.sql.parquet.columnarReaderBatchSize": "4"}):  # a block's row takes several MB
        words_only = blocks.select("block", "first", "known", "numbers")
        totals = [
            written(_totals(words_only.mapInArrow(explode, "block long, gram long, own long")).withColumn("part", F.lit(part)), "lm-totals")
            for part, explode in [(-1, explode_words), *[(part, explode_grams(part)) for part in range(PARTS)]]]
        scores = written(
            blocks.drop("n").groupBy("block").cogroup(reduce(DataFrame.unionByName, totals).groupBy("block")).applyInArrow(
                score, f"doc_id {id_type}, n_words long, log_score double"), "lm-documents")
    return scores.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def _totals(grams: DataFrame) -> DataFrame:
    """How often the n-grams of each block occur in all blocks of ``grams(block, gram, own)``.

    Each row lists the totals of a block's n-grams in one range of hashes, in
    their order. A partition holds successive ranges, so only ``grams`` is shuffled.
    """
    partitions = int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.shiftright((F.shiftright("gram", 32) + 2**31) * (partitions * RANGES), 32).cast("int")
    return (
        grams.withColumn("range", number).withColumn("partition", F.floor(F.col("range") / RANGES).cast("int"))
        .repartitionById(partitions, "partition").groupBy("partition", "range")
        .applyInArrow(_summed, "block long, range int, totals array<long>"))


def _summed(rows: pa.Table) -> pa.Table:
    """The totals of one range of hashes. A block has an n-gram once, so the most frequent one has no more rows than there are blocks."""
    block, gram, own = (rows[name].to_numpy() for name in ("block", "gram", "own"))
    _, which = np.unique(gram, return_inverse=True)
    total = np.bincount(which, own).astype(np.int64)[which]
    order = np.lexsort((which, block))
    blocks, starts = np.unique(block[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(order)], pa.int32()), pa.array(total[order]))
    return pa.table({"block": blocks, "range": rows["range"][:len(blocks)], "totals": lists})


def _rows(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    yield from (rows.slice(i, ROWS) for i in range(0, rows.num_rows, ROWS))


def _own(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How often each entry's item occurs in its own text; the entries are in the order of their texts."""
    entries = np.sort(item.astype(np.int64) << 32 | np.arange(len(item)))
    at = entries & 0xFFFFFFFF
    item, text = entries >> 32, text[at]
    starts = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (text[1:] != text[:-1])])
    n = np.diff(np.r_[starts, len(at)])
    own = np.empty(len(at), np.int64)
    own[at] = np.repeat(n, n)
    return own
