"""Removal of byte strings that occur more than once anywhere in a corpus.

A suffix of every byte would be many times the input. As induced sorting does,
this sorts only some of them and derives the rest. Each string of LENGTH bytes
has an anchor, the GRAM bytes in it whose hash is smallest; the same string has
the same anchor wherever it stands. Strings can only be equal where anchors
are, so:

1. Anchors are counted by their bytes. Those that occur once are done. The most
   frequent ones are looked up where they are; only the others are shuffled.
2. All strings of an anchor lie in one stretch of text around it. Where a whole
   stretch recurs, so do all its strings.
3. What remains are stretches at the edges of repeated passages. Only their
   strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.workspace import cleared, written
from eavshift.llm.text import RunHashes, chunks, mix, utf8

GRAM = 100
CHUNK = 2 << 20
BROADCAST_ROWS = 1_000_000  # 24 MB of spans
SHARES = 10_000  # a key with more than this fraction of all rows is looked up without a shuffle
PLACE_BITS = np.uint64(32)  # of an anchor's key; the other bits are its hash's, as many in every slice of text
_CODE = np.random.RandomState(11).permutation(256).astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(1)


def _anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` grams the place of its smallest, the first of equals."""
    keys = np.full(-(-len(grams) // width) * width + width, 2**64 - 1, np.uint64)
    keys[:len(grams)] = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    rows = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(grams) - width + 1
    least = np.minimum(ahead[:n], behind[width - 1:width - 1 + n])
    return (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _stretches(part: pa.RecordBatch, length: int, gram: int) -> pa.RecordBatch:
    """One row per anchor: the text's key, where its strings start and how many they are, and two hashes."""
    data, first = utf8(part["text"])
    starts = np.zeros(0, np.int64)
    if len(data) >= length:
        hashes = RunHashes(_CODE[data])
        grams = hashes.all_of(gram)
        anchor = _anchors(grams, length - gram + 1)
        at = np.arange(len(anchor))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(anchor)]
        inside = at + length <= first[text + 1]
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
        starts = np.flatnonzero(inside & new)
        ends = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True]) + 1
    if not len(starts):
        empty = pa.array([], pa.int64())
        return pa.RecordBatch.from_arrays([empty] * 5, ["key", "start", "n", "gram", "stretch"])
    near = (anchor[starts] - starts).astype(np.uint64)
    stretch = mix(hashes.of(starts, ends - 1 + length) + near)
    keys = part["key"].to_numpy(zero_copy_only=False)[text[starts]]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (keys, starts - first[text[starts]], ends - starts,
                               grams[anchor[starts]].view(np.int64), stretch.view(np.int64))],
        ["key", "start", "n", "gram", "stretch"])


def _spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (n[0] of them), then the same for the next, and so on."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _flat(lists: pa.ListArray) -> list[np.ndarray]:
    """The fields of all entries of a column of lists of structs, and the row of each entry."""
    entries = lists.flatten()
    per = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    fields = [entries.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(entries.type.num_fields)]
    return [*fields, np.repeat(np.arange(len(lists)), per)]


def _with(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Texts joined with per-text lists by key; the lists are broadcast only while they are few."""
    few = lists.agg(F.sum(F.size("spans"))).first()[0] or 0
    return docs.join(F.broadcast(lists) if few <= BROADCAST_ROWS else lists, "key", how)


def _looked_up(rows: DataFrame, table: DataFrame, on: list[str], size: str) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per key and says in ``size`` how many of ``rows`` have it.

    Fewer than SHARES keys can hold more than that fraction of all rows. They
    are broadcast, so that no task of the shuffle gets a frequent key.
    """
    most = (table.agg(F.sum(size)).first()[0] or 0) / SHARES
    frequent = F.broadcast(table.where(F.col(size) > most))
    others = rows.join(frequent.select(*on), on, "left_anti").join(table.where(F.col(size) <= most), on)
    return rows.join(frequent, on).unionByName(others)


def repeated_spans(docs: DataFrame, length: int = 200, gram: int = GRAM) -> DataFrame:
    """(key, spans) of the texts of ``docs(key, text)`` that hold strings of ``length`` bytes found elsewhere too.

    ``spans`` are (start, n): n such strings start at start and the following
    bytes. Equal texts have equal keys.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", CHUNK):
                yield _stretches(part, length, gram)

    all_ = docs.mapInArrow(anchors, "key long, start long, n long, gram long, stretch long")
    with cleared(docs.sparkSession):
        several = written(all_.groupBy("gram").agg(F.count(F.lit(1)).alias("anchors")).where("anchors > 1"), "repeat-grams")
        again = written(_looked_up(all_, several, ["gram"], "anchors").drop("anchors"), "repeat-anchors")
        counts = written(again.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("copies")), "repeat-stretches")
        fewest = written(
            counts.groupBy("gram").agg(F.count(F.lit(1)).alias("stretches"), (F.min("copies") == 1).alias("edge")), "repeat-fewest")
        kinds = written(_looked_up(counts, fewest, ["gram"], "stretches").drop("stretches"), "repeat-kinds")
        found = written(
            _looked_up(again, kinds, ["gram", "stretch"], "copies").select("key", "start", "n", "stretch", "copies", "edge"), "repeats", result=True)
    whole = found.where("copies > 1").select("key", "start", "n").distinct()

    # at the edges, each different stretch stands for its copies
    sample = found.where("edge").groupBy("stretch").agg(
        F.min(F.struct("key", "start", "n", F.least("copies", F.lit(2)).alias("copies"))).alias("s")).select("s.*")
    lists = written(
        sample.groupBy("key").agg(F.collect_list(F.struct("start", "n", "copies")).alias("spans")), "repeat-edges")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(batch["key"].to_numpy(), return_index=True)  # equal texts would only say the same
            for part in chunks(batch.take(pa.array(once)), "text", CHUNK):
                data, first = utf8(part["text"])
                start, n, copies, text = _flat(part["spans"])
                at, text = _spread(start + first[text], n), np.repeat(text, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(RunHashes(_CODE[data]).of(at, at + length).view(np.int64)), pa.array(part["key"].to_numpy()[text]),
                     pa.array(at - first[text]), pa.array(np.repeat(copies, n))], ["string", "key", "start", "copies"])

    each = (
        _with(docs, lists, "inner").select("key", "text", "spans")
        .mapInArrow(strings, "string long, key long, start long, copies long").repartition("string")
    )
    shared = each.groupBy("string").agg(F.sum("copies").alias("places")).where("places > 1")
    edges = each.where("copies = 1").join(shared, "string").select("key", "start", F.lit(1).cast("long").alias("n"))
    return whole.unionByName(edges).groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs(doc_id, text)``.

    Each byte covered by a string of ``length`` bytes that also starts
    elsewhere, in any row's text, the same one included, is removed; n_spans
    counts the runs removed. Strings are judged on the texts as given, as
    UTF-8, and never reach from one text into the next. ``kept`` is binary, as
    a cut may fall within a character. A null text is empty. Repeated rows are
    texts that recur. Columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    spans = written(repeated_spans(docs, length), "repeat-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", CHUNK):
                data, first = utf8(part["text"])
                start, n, text = _flat(part["spans"])
                change = np.bincount(start + first[text], minlength=len(data) + 1)
                change -= np.bincount(start + n - 1 + length + first[text], minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                begins = gone & ~np.r_[False, gone[:-1]]
                at = first[:-1][np.diff(first) > 0]
                begins[at] = gone[at]
                removed, runs = (np.diff(np.r_[0, np.cumsum(x)][first]) for x in (gone, begins))
                size = np.diff(first)
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(size),
                    [None, pa.py_buffer(np.r_[0, np.cumsum(size - removed)]), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, (size, removed, runs)), kept.cast(pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _with(docs, spans, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
