"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

The similarity is exact. All n-grams get one global order, frequent ones last,
and that order is cut into fragments:

* The first fragment of a document is its prefix: so many of its first n-grams
  that two similar documents must share one of them. Only documents that meet
  there are compared.
* A pair's overlap is counted in each fragment separately, and summed.

Documents with equal sets are one node. In a large group of near copies every
document would meet every other, so a first pass compares each node only with
hubs: of all nodes with an n-gram, the one that has least of its own. In a
group of edited copies that is the text they were copied from, or the nearest
to it. A second pass compares all nodes that still meet although nothing
connects them. What it leaves out lies within one group already, so the groups
are the same as if all pairs had been compared.

The first n-gram that two sets share tells how many they can share at most:
one, and what follows it in either. Pairs that cannot be similar by that bound
are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavshift.llm.text import chunks, shingles, utf8, words
from eavshift.operators.graph import components
from eavshift.workspace import cleared, settings, written

FREQUENT_SHARE = 1 / 10_000  # of the documents: n-grams in more of them are ordered last, by frequency
FRAGMENTS = 8
LEVEL_BITS = 59
SIZE_STEPS = 128  # set sizes up to twice this are told apart; above, each doubling has so many classes
BATCH_BYTES = 4 << 20  # of the rows that a task hands to Python at once
FILTER_BITS = 1 << 25  # of the set of documents that are cut into fragments


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each slice of the batch with its texts' sorted distinct n-gram hashes."""
    for part in chunks(batch, "text"):
        hashes, at = shingles(*words(*utf8(part["text"])), size)
        yield part, [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]


def _repeated(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in at least ``least`` of the sets, sorted, and in how many each is. Only these take memory beside a copy of the sets."""
    grams = np.concatenate([np.zeros(0, np.uint64), *sets])
    grams.sort()
    ahead = grams[least - 1:]
    found = np.unique(ahead[ahead == grams[:len(ahead)]])
    return found, np.searchsorted(grams, found, "right") - np.searchsorted(grams, found)


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams in more than FREQUENT_SHARE of all documents, sorted, and their order levels.

    An n-gram that frequent overall is that frequent in at least one batch, so
    each task reports only its batches' frequent ones. There are at most
    (mean set size / FREQUENT_SHARE) of them, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.concatenate(found) for _, found in _sets(batch, size)]
            grams, n = _repeated(sets, max(2, ceil(FREQUENT_SHARE * batch.num_rows)))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    least = max(2, FREQUENT_SHARE * docs.count())
    rows = (
        docs.select("text").mapInArrow(count, "gram long, n long")
        .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        .toPandas()
    )
    grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
    levels = np.minimum(1 + np.log2(np.maximum(rows["n"].to_numpy(float) / least, 1)), 15).astype(np.uint64)
    order = np.argsort(grams)
    return grams[order], levels[order]


def _ordered(grams: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The n-grams' places in the global order, ascending: frequency level first, then hash."""
    keys = grams >> np.uint64(64 - LEVEL_BITS)
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], grams), len(frequent[0]) - 1)
        keys |= np.where(frequent[0][at] == grams, frequent[1][at], np.uint64(0)) << np.uint64(LEVEL_BITS)
    return np.sort(keys.view(np.int64))


def _node(grams: np.ndarray) -> int | None:
    """A 63-bit name of a set; None for the empty set."""
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little") >> 1 if len(grams) else None


def _prefix(n: int, percent: int) -> int:
    """How many of its n first n-grams a document must show to meet every similar one."""
    return n - -(-n * percent // 100) + 1


def _lists(keys: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))


def _parities(grams: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of n-grams fall on them; about one bit for two n-grams.

    Two sets differ in at least as many n-grams as their bits do.
    """
    bits = max(64, 1 << (len(grams) // 2).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _differ(percent: int) -> Column:
    """Whether the bits xa and xb of two sets of na and nb n-grams show that these are not similar.

    Of two lengths, the longer is folded to the shorter one.
    """
    known = F.expr("""aggregate(sequence(0, least(size(xa), size(xb)) - 1), 0, (n, i) -> n + bit_count(
        xa[i] ^ xb[i] ^ if(size(xa) > size(xb), xa[i + size(xb)], 0L) ^ if(size(xb) > size(xa), xb[i + size(xa)], 0L)))""")
    return ~_enough((F.col("na") + F.col("nb") - known) / 2, percent)


def _enough(overlap: Column, percent: int) -> Column:
    """Whether sets of na and nb n-grams with this overlap are similar."""
    return 100 * overlap >= percent * (F.col("na") + F.col("nb") - overlap)


def _can_match(met: Column, percent: int) -> Column:
    """Whether sets can be similar that share ``met`` n-grams up to their places pa and pb, which hold the last of these."""
    return _enough(met + F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")) - 1, percent)


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b, na, nb) that can be similar, of one row (a, b, na, nb, pa, pb) for each n-gram they share."""
    return (
        met.where(_can_match(F.lit(1), percent)).groupBy("a", "b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("met"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
        .where(_can_match(F.col("met"), percent)).select("a", "b", "na", "nb")
    )


def _hub_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of a node and a hub, from ``shared(gram, node, n, place, common)``."""
    item = F.struct(F.col("node").alias("node"), F.col("n").alias("n"), F.col("place").alias("place"))
    hubs = shared.groupBy("gram").agg(F.max_by(item, F.struct("common", F.hash("node"), "node")).alias("hub"))
    met = shared.select("gram", item.alias("own")).join(hubs, "gram").where("own.node <> hub.node")
    return _candidates(
        met.select(F.least("own", "hub").alias("a"), F.greatest("own", "hub").alias("b"))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.n").alias("na"), F.col("b.n").alias("nb"),
                F.col("a.place").alias("pa"), F.col("b.place").alias("pb")), percent)


def _size_class(n: Column) -> Column:
    shift = F.greatest(F.length(F.bin(n)) - SIZE_STEPS.bit_length(), F.lit(0))
    return F.call_function("shiftright", n, shift) + SIZE_STEPS * shift


def _other_pairs(labelled: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes with different labels, from ``labelled(gram, node, n, place, label)``.

    The larger set b of a pair looks for the smaller one, a, under each size
    at which the two can still be similar and a set with the n-gram exists.
    """
    share = percent / (100 + percent)
    fits = F.col("n") - F.col("place") >= 2 * share * F.col("n") - 1e-6  # beside a larger set
    own = _size_class(F.col("n"))
    apart = labelled.groupBy("gram").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.collect_set(F.when(fits, own)).alias("sizes"),
    ).where("lo < hi and size(sizes) > 0").drop("lo", "hi")
    meeting = written(labelled.join(apart, "gram"), "ngram-apart")
    least, most = F.col("n") * percent / 100, F.least(F.col("n"), (F.col("n") - F.col("place")) / share - F.col("n"))
    within = F.filter("sizes", lambda s: s.between(_size_class(F.ceil(least - 1e-6)), _size_class(F.floor(most + 1e-6))))
    side = {s: [F.col("node").alias(s), F.col("n").alias(f"n{s}"), F.col("place").alias(f"p{s}"), F.col("label").alias(f"l{s}")]
            for s in "ab"}
    small = meeting.where(fits).select("gram", own.alias("size"), *side["a"])
    large = meeting.where(most >= least - 1e-6).select("gram", F.explode(within).alias("size"), *side["b"])
    return _candidates(
        small.join(large, ["gram", "size"])
        .where((F.col("la") != F.col("lb")) & (F.struct("na", "a") < F.struct("nb", "b"))), percent)


def _member(spark, ids: DataFrame):
    """A filter of bounded size that passes all hashes ``ids(id)``, and few others unless there are very many."""
    bit = F.pmod("id", F.lit(FILTER_BITS))
    rows = ids.groupBy(F.floor(bit / 32).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(id, 32) as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return spark.sparkContext.broadcast(bits)


def _links(close: DataFrame, nodes: DataFrame, docs: DataFrame, frequent, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs ``close(a, b, na, nb)`` of nodes that are similar."""
    side = {s: nodes.select(F.col("node").alias(s), F.col("parities").alias(f"x{s}")) for s in "ab"}
    close = written(close.join(side["a"], "a").join(side["b"], "b").where(~_differ(percent)).drop("xa", "xb"), "ngram-pairs")
    wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = _member(docs.sparkSession, nodes.join(wanted, "node").select(F.xxhash64("doc_id").alias("id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (np.arange(1, FRAGMENTS + 1) << (LEVEL_BITS - FRAGMENTS.bit_length() + 1)).astype(np.int64)
        for batch in batches:
            at = np.mod(batch["id"].to_numpy(), FILTER_BITS)
            hit = known.value[at // 32] >> (at % 32).astype(np.uint32) & np.uint32(1)
            for _, found in _sets(batch.filter(pa.array(hit.astype(bool))), size):
                names = np.repeat(np.array([_node(s) or -1 for s in found], np.int64), FRAGMENTS + 1)
                ordered = [_ordered(s, frequent) for s in found]
                pieces = [p for keys in ordered for p in np.split(keys, np.searchsorted(keys, edges))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.tile(np.arange(FRAGMENTS + 1, dtype=np.int32), len(found))),
                     _lists(pieces)], ["node", "fragment", "keys"])

    fragments = written(
        docs.select("text", F.xxhash64("doc_id").alias("id"))
        .mapInArrow(cut, "node long, fragment int, keys array<long>")
        .where(F.size("keys") > 0)
        .join(wanted, "node", "left_semi")
        .dropDuplicates(["node", "fragment"]),
        "ngram-fragments",
    )
    a = fragments.select(F.col("node").alias("a"), "fragment", F.col("keys").alias("ka"))
    b = fragments.select(F.col("node").alias("b"), "fragment", F.col("keys").alias("kb"))
    return (
        close.join(a, "a").join(b, ["b", "fragment"])
        .select("a", "b", "na", "nb", F.size(F.array_intersect("ka", "kb")).alias("partial"))
        .groupBy("a", "b", "na", "nb").agg(F.sum("partial").alias("overlap"))
        .where(_enough(F.col("overlap"), percent))
        .select("a", "b")
    )


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of distinct ``size``-word n-grams
    have a Jaccard similarity of at least ``percent`` / 100. component_id is
    the smallest doc_id that can be reached by links, the row's own included.

    A text of fewer words is one n-gram. A null text or one without words has
    an empty set and is linked with nothing. Repeated rows come back as often
    as they went in. A row without doc_id is linked with equal sets only.
    Columns other than doc_id and text are ignored.
    """
    with cleared(docs.sparkSession):
        return _groups(docs.select("doc_id", "text"), size, percent)


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    frequent = _frequent(docs, size)
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}):
        return written(_linked(docs, frequent, size, percent), "ngram-groups", result=True)


def _linked(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], size: int, percent: int) -> DataFrame:
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _sets(batch, size):
                keys = [_ordered(s, frequent)[:_prefix(len(s), percent)] if len(s) else s.view(np.int64) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([_node(s) for s in found], pa.int64()),
                     pa.array([len(s) for s in found], pa.int64()), _lists(keys), _lists([_parities(s) for s in found])],
                    ["doc_id", "node", "n", "keys", "parities"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = written(docs.mapInArrow(prefixes, f"doc_id {id_type}, node long, n long, keys array<long>, parities array<long>"), "ngram-sets")
    named = sets.where("node is not null")
    nodes = written(named.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("parities").alias("parities")), "ngram-nodes")

    # n-grams in the prefixes of at least two nodes; of copies, any one row will do
    grams = named.groupBy("node").agg(F.first("n").alias("n"), F.first("keys").alias("keys")).select(
        "node", "n", F.posexplode("keys").alias("place", "gram"))
    twice = grams.groupBy("gram").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    shared = written(grams.join(twice.select("gram"), "gram"), "ngram-shared")
    common = shared.groupBy("node").agg(F.count(F.lit(1)).alias("common"))
    first = written(_hub_pairs(shared.join(common, "node"), percent), "ngram-hubs")
    links = written(_links(first, nodes, docs, frequent, size, percent), "ngram-links")

    labels = components(links)
    labelled = shared.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    second = _other_pairs(labelled, percent)
    tried = first.select("a", "b").unionByName(first.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rest = written(second.join(tried, ["a", "b"], "left_anti"), "ngram-rest")
    links = links.unionByName(_links(rest, nodes, docs, frequent, size, percent))

    labels = components(links)
    smallest = (
        nodes.join(labels, "node", "left").select("doc_id", F.coalesce("label", "node").alias("label"))
        .groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    groups = nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label")).join(
        smallest, "label").select("node", "component_id")
    return sets.join(groups, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
