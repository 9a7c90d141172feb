"""Benchmark passages in documents, found by the q-gram lemma and verified by banded alignment.

A passage of n characters that stands in a text with at most e edits shares at
least n + 1 - q - e * q of its q-grams with it, all close to one diagonal of
the two texts' alignment. Shared q-grams are counted in overlapping diagonal
bands, each wide enough for any alignment within the budget. Regions that reach
the bound are aligned; the edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.llm.text import RunHashes, chunks, mix
from eavshift.workspace import written

Q = 12
EDITS = 0.05  # edits allowed per character of a passage
PASSAGE = 400  # longer benchmark items are looked for in overlapping pieces of this length
QUOTE = 200  # the shortest part of a longer item that counts as a leak, some 35 to 40 words
PIECE = 160  # parts are looked for by pieces of this length, QUOTE - PIECE apart, so that each part holds a whole one
BLOCK_CHARS = 5_000_000  # benchmark text in one index, which takes some 16 bytes a character
SLICE_BYTES = 1 << 18  # of text that is searched at a time
FILTER_BITS = 22
LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hashes of all runs of q characters."""
    return RunHashes(mix(codes.astype(np.uint64) + np.uint64(1))).all_of(q)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def align(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of the whole passage in ``text``, or None above ``most`` edits.

    ``text`` must begin at most 2 * (most + 1) characters before the place, so
    only that many diagonals and ``most`` on either side are followed.
    """
    width = 4 * (most + 1)
    shift = np.arange(width)
    cost, begin = np.zeros(width, np.int64), shift.copy()
    padded = np.full(len(passage) + width, 2**32 - 1, np.uint32)
    padded[:min(len(text), len(padded))] = text[:len(padded)]
    scale = 1 << 32  # cost and start travel as one number; ties go to the earlier start
    state = cost * scale + begin
    for i, code in enumerate(passage):
        step = state + (padded[i:i + width] != code) * scale
        step[:-1] = np.minimum(step[:-1], state[1:] + scale)
        state = np.minimum.accumulate(step - shift * scale) + shift * scale
    at = int(np.argmin(state))
    edits, start = divmod(int(state[at]), scale)
    return (edits, start, min(at + len(passage), len(text))) if edits <= most else None


class Passages:
    """An index of the q-grams of a bounded set of benchmark items.

    Each q-gram is held once, with its place in the items laid end to end. The
    pieces that are searched for start at regular distances, so those that
    cover a place are found by arithmetic.
    """

    def __init__(self, items: list[tuple[int, str]], q: int, edits: float) -> None:
        self.q = q
        self.short = Words([(item, text) for item, text in items if len(text) < q])
        items = [(item, text) for item, text in items if len(text) >= q]
        self.codes = _codes("".join(text for _, text in items))
        size = np.array([len(text) for _, text in items], np.int64)
        self.first = np.r_[0, np.cumsum(size)]
        grams = _grams(self.codes, q)
        self.spot = np.argsort(grams, kind="stable").astype(np.int32)
        within = self.spot + q <= self.first[np.searchsorted(self.first, self.spot, "right")]
        self.spot = self.spot[within]
        self.grams = grams[self.spot]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - FILTER_BITS)] = True

        # whole items or pieces of PASSAGE first, then the pieces of quoted parts
        longs = np.maximum(1, -(-size // (PASSAGE // 2)) - 1)
        parts = np.where(size > QUOTE, (size - PIECE) // (QUOTE - PIECE) + 1, 0)
        ends = np.cumsum(np.r_[longs, parts])
        self.long = int(longs.sum())
        self.families = [
            (PASSAGE // 2, PASSAGE, longs, ends[:len(size)] - longs), (QUOTE - PIECE, PIECE, parts, ends[len(size):] - parts)]
        self.owner = np.repeat(np.tile(np.arange(len(size)), 2), np.r_[longs, parts])
        self.start = np.concatenate([
            (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * stride for stride, _, n, _ in self.families])
        self.size = np.minimum(np.where(np.arange(len(self.start)) < self.long, PASSAGE, PIECE), size[self.owner] - self.start)
        most = np.where(np.arange(len(self.size)) < self.long, self.size, QUOTE) * edits
        self.most = np.minimum(most.astype(np.int64), np.maximum(0, self.size - q) // q)  # more could leave no q-gram whole
        self.bound = self.size + 1 - q - self.most * q
        self.ids = [item for item, _ in items]

    def _shared(self, codes: RunHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the text has a q-gram of a piece: the place in the text, the piece, and the place in the piece."""
        hashes = codes.all_of(self.q)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.grams, hashes[at])
        n = np.searchsorted(self.grams, hashes[at], "right") - low
        at, spot = np.repeat(at, n), self.spot[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        item = np.searchsorted(self.first, spot, "right") - 1
        place = spot - self.first[item]
        found = []
        for stride, length, pieces, base in self.families:
            low = np.maximum(0, -((length - self.q - place) // stride))
            n = np.maximum(0, np.minimum(place // stride, pieces[item] - 1) + 1 - low)
            piece = np.arange(n.sum()) + np.repeat(base[item] + low - np.cumsum(n) + n, n)
            found.append((np.repeat(at, n), piece, np.repeat(place, n) - self.start[piece]))
        return tuple(map(np.concatenate, zip(*found)))

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """The benchmark items in each text, best place of each."""
        texts = pc.utf8_lower(pc.fill_null(texts, ""))
        size = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.r_[0, np.cumsum(size)]
        codes = _codes("".join(texts.to_pylist()))
        hashes = RunHashes(mix(codes.astype(np.uint64) + np.uint64(1)))
        best = self.short.search(codes, first, hashes)
        if len(self.grams) and len(codes) >= self.q:
            self._align(codes, first, hashes, best)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for (t, item), (edits, begin, end) in sorted(best.items()):
            found[t].append({"item_id": item, "start": begin, "end": end, "edits": edits})
        return found

    def _align(self, codes: np.ndarray, first: np.ndarray, hashes: RunHashes, best: dict[tuple[int, int], tuple]) -> None:
        """Add to ``best`` the pieces that reach their bound in a band and align within their budget."""
        at, piece, place = self._shared(hashes)
        text = np.searchsorted(first, at, "right") - 1
        inside = at + self.q <= first[text + 1]
        at, piece, place, text = at[inside], piece[inside], place[inside], text[inside]
        band = (at - first[text] - place + PASSAGE) // (self.most[piece] + 1)
        # each band is two halves wide and overlaps the next by one
        keys = np.r_[np.c_[text, piece, band], np.c_[text, piece, band - 1]]
        keys, shared = np.unique(keys, axis=0, return_counts=True) if len(keys) else (keys, np.zeros(0, int))
        whole: set[tuple[int, int]] = set()
        for t, p, b in keys[shared >= self.bound[keys[:, 1]]]:  # of each text, the long pieces come first
            owner = self.owner[p]
            if p >= self.long and (t, owner) in whole:
                continue
            most, begin = int(self.most[p]), self.first[owner] + self.start[p]
            passage = self.codes[begin:begin + self.size[p]]
            start = max(0, int(b * (most + 1)) - PASSAGE - most)
            region = codes[first[t] + start:min(first[t + 1], first[t] + start + len(passage) + 4 * (most + 1))]
            place = align(passage, region, most)
            if place:
                edits, begin, end = place
                key = int(t), self.ids[owner]
                best[key] = min(best.get(key, (edits + 1,)), (edits, start + begin, start + end))
                if p < self.long:
                    whole.add((t, owner))


class Words:
    """Benchmark items too short for a q-gram, found where they stand exactly and not inside a longer word."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        items = [(item, text) for item, text in items if any(c.isalnum() for c in text)]
        for size in {len(text) for _, text in items}:
            own = [(item, text) for item, text in items if len(text) == size]
            hashes = np.concatenate([_grams(_codes(text), size) for _, text in own])
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = hashes[order], np.array([item for item, _ in own], np.int64)[order]

    def search(self, codes: np.ndarray, first: np.ndarray, hashes: RunHashes) -> dict[tuple[int, int], tuple]:
        """{(text, item): (0, start, end)} of each item's first place in each text."""
        best: dict[tuple[int, int], tuple] = {}
        if not self.by_size or not len(codes):
            return best
        kinds, kind = np.unique(codes, return_inverse=True)
        letter = np.array([chr(c).isalnum() for c in kinds])[kind]
        joined = np.r_[False, letter[:-1] & letter[1:], False]  # no word begins or ends between these two
        joined[first] = False
        for size, (known, items) in self.by_size.items():
            runs = hashes.all_of(size)
            at = np.flatnonzero(~joined[:len(runs)] & ~joined[size:size + len(runs)])
            at = at[np.isin(runs[at], known)]
            text = np.searchsorted(first, at, "right") - 1
            inside = at + size <= first[text + 1]
            at, text = at[inside], text[inside]
            # the first place of each run of characters in each text
            _, once = np.unique(np.c_[text.astype(np.uint64), runs[at]], axis=0, return_index=True)
            for i in once:
                begin = int(at[i] - first[text[i]])
                for item in items[slice(*(np.searchsorted(known, runs[at[i]], side) for side in ("left", "right")))]:
                    key, place = (int(text[i]), int(item)), (0, begin, begin + size)
                    best[key] = min(best.get(key, place), place)
        return best


def _search(docs: DataFrame, index: Broadcast) -> DataFrame:
    """``docs`` with the leaks that one index finds."""
    docs = docs.withColumn("leaks", F.expr(f"cast(null as {LEAKS})"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                at = part.schema.get_field_index("leaks")
                field = part.schema.field(at)
                yield part.set_column(at, field, pa.array(index.value.search(part["text"]), field.type))

    return docs.mapInArrow(search, docs.schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, q: int = Q, edits: float = EDITS) -> DataFrame:
    """Add ``leaks`` to ``docs(text)``: the benchmark items that stand in each text, and where.

    ``benchmark`` has item_id and text. Case is ignored. An item counts as
    found if all of it, or any part of at least QUOTE characters, is in the
    text with at most ``edits`` edits per character, and fewer than one for
    every ``q`` characters. Shorter parts count only if they hold one of the
    pieces of PIECE characters that parts are found by; the place given is
    then that piece's. Items with fewer than ``q`` characters count where they
    stand exactly, not inside a longer word. Items without id, and short ones
    without a letter or digit, are never found; a null text has no leaks.
    Offsets count code points of the lower-cased text. Rows and other columns
    are kept; ``leaks``, ordered by item, replaces a column of that name.

    A benchmark of over BLOCK_CHARS characters is searched for in blocks, each
    by tasks of its own, so that no task holds more than one block's index.
    What they find is joined back by the text it was found in.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).dropna().distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    docs = docs.drop("leaks")

    def index(block: int) -> Broadcast:
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        return spark.sparkContext.broadcast(Passages([tuple(r) for r in own.collect()], q, edits))

    if blocks == 1:
        return _search(docs, index(0))
    text = F.md5(F.col("text").cast("binary"))
    found = [
        _search(docs.select("text"), index(block)).where(F.size("leaks") > 0)
        .select(text.alias("key"), F.lit(block).alias("block"), "leaks") for block in range(blocks)]
    found = written(reduce(DataFrame.unionAll, found).dropDuplicates(["key", "block"]), "leaks")
    found = found.groupBy("key").agg(F.array_sort(F.flatten(F.collect_list("leaks"))).alias("leaks"))
    return (
        docs.alias("d").join(found.alias("f"), F.md5(F.col("d.text").cast("binary")) == F.col("f.key"), "left")
        .select("d.*", F.coalesce("f.leaks", F.expr(f"cast(array() as {LEAKS})")).alias("leaks"))
    )
