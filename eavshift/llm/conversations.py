"""The prefix trie of conversations: which opening turns are shared, by whom, and what sharing them saves.

Conversations are cut into blocks of a few turns. Each block has a digest, and
the digests of a conversation's blocks so far name its prefix. Conversations
are grouped by these whole blocks first. Only where blocks that follow the
same prefix differ are they taken apart, to find the turn at which they part.
Everything after the first step works on digests, not on texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavshift.operators.sequence import running
from eavshift.workspace import cleared, written

BLOCK_TURNS = 4
PIECE = 256  # conversation ids that are joined to one string at a time
NODE = ["depth", "a", "b"]
WORD = r"[^\x20\x09-\x0D]+"


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """One row per conversation and block: its turns' prefix digests, the digest before it, and the words after it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    count = F.regexp_count(text, F.lit(WORD)).cast("long")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        count.alias("words"), count.alias("upto"), F.lit(1).cast("long").alias("depth"))
    stretch = F.coalesce(F.floor(F.col("turn") / 4096), F.lit(-(1 << 62)))
    rows = running(rows, ["conv_id"], stretch, [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")],
                   {"depth": F.sum, "upto": F.sum})
    rows = written(rows.drop("turn"), "conversation-turns")
    whole = rows.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max("upto").alias("total"))

    own = {lane: F.xxhash64(F.lit(seed), "block", "turns.a", "turns.b") for lane, seed in (("a", 2), ("b", 3))}
    blocks = (
        rows.groupBy("conv_id", F.floor((F.col("depth") - 1) / size).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "words", "upto"))).alias("turns"))
        .withColumns({"end_a": own["a"], "end_b": own["b"]})
    )
    blocks = running(blocks, ["conv_id"], F.floor(F.col("block") / 4096), [F.col("block")], {"end_a": F.bit_xor, "end_b": F.bit_xor})
    start = {lane: F.col(f"end_{lane}").bitwiseXOR(own[lane]) for lane in "ab"}
    blocks = blocks.withColumns({f"start_{lane}": start[lane] for lane in "ab"})
    nodes = F.transform("turns", lambda t, i: F.struct(
        t["depth"].alias("depth"), t["words"].alias("words"),
        *[F.col(f"start_{lane}").bitwiseXOR(F.xxhash64(
            F.lit(seed), "block", F.slice("turns.a", F.lit(1), i + 1), F.slice("turns.b", F.lit(1), i + 1))).alias(lane)
          for lane, seed in (("a", 2), ("b", 3))],
        F.aggregate(F.slice("turns.words", i + 1, F.size("turns")), F.lit(0).cast("long"), lambda n, w: n + w).alias("inner")))
    last = F.element_at("turns", -1)
    return blocks.join(whole, "conv_id").select(
        "conv_id", "block", "start_a", "start_b", "end_a", "end_b", nodes.alias("nodes"),
        (F.col("total") - last["upto"]).alias("after"), (last["depth"] == F.col("length")).alias("final"))


def _fold(blocks: DataFrame, size: int, measures: dict[str, tuple[Callable[[Column], Column], Callable[[int], Column]]]) -> DataFrame:
    """One row per node, with its parent's digests, its turn's words, and ``measures`` over the conversations through it.

    A measure is an aggregate and, for each place in a block, the value that a conversation adds there.
    """
    groups = blocks.groupBy("block", "start_a", "start_b", "end_a", "end_b").agg(
        F.first("nodes").alias("nodes"),
        *[F.array(*[total(value(i)) for i in range(size)]).alias(name) for name, (total, value) in measures.items()])
    parting = groups.groupBy("block", "start_a", "start_b").agg((F.count(F.lit(1)) > 1).alias("parting"))
    turns = groups.join(parting, ["block", "start_a", "start_b"]).select(
        "*", F.posexplode("nodes").alias("i", "node")).select(
        "parting", "node.depth", "node.a", "node.b", "node.words",
        *[F.when(F.col("i") == 0, F.col(f"start_{lane}")).otherwise(F.get("nodes", F.col("i") - 1)[lane]).alias(f"parent_{lane}")
          for lane in "ab"],
        *[F.get(name, F.col("i")).alias(name) for name in measures])
    split = turns.where("parting").groupBy(*NODE, "words", "parent_a", "parent_b").agg(
        *[total(F.col(name)).alias(name) for name, (total, _) in measures.items()])
    return turns.where("not parting").drop("parting").unionByName(split)


def _digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ascending ids of ``ends(depth, a, b, conv_id)``, however many there are."""
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node, state):
            return pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=state.hexdigest())])

        now, state = None, None
        for batch in batches:
            for *node, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if node != now:
                    if now:
                        yield row(now, state)
                    now, state = node, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if now:
            yield row(now, state)

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(
        digest, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of opening turns of ``turns(conv_id, turn, role, text)``, the empty one included.

    conv_id is the smallest conversation that starts so, depth the number of
    turns, parent_conv_id the conv_id of the sequence without its last turn,
    n_convs the number of conversations that start so, n_children the number
    of different next turns, n_leaves the number of sequences without a next
    turn below or at this one. saved_tokens counts the words that need no
    second reading below or at this one, if shared turns are read once.
    ends_sha256 is the digest of the conversations that end here: their ids,
    ascending, with commas between.

    Turns are ordered by ``turn``, null first; turns of one number are ordered
    by content, and repeated rows are turns of their own. A null role or text
    is an empty one. Rows without conv_id are left out. ``conversations(conv_id)``
    may name conversations that have no turns. Without any conversation there
    is no row. Other columns are ignored.
    """
    spark = turns.sparkSession
    with cleared(spark):
        blocks = written(_blocks(turns, block_turns), "conversation-blocks")
        members = blocks.where("block = 0").select("conv_id")
        silent = blocks.select("conv_id").limit(0)
        if conversations is not None:
            named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
            silent = written(named.join(members, "conv_id", "left_anti"), "conversations-without-turns")

        left = lambda i: F.col("after") + F.get("nodes", F.lit(i))["inner"]
        nodes = written(_fold(blocks, block_turns, {
            "n_convs": (F.sum, lambda i: F.lit(1).cast("long")),
            "conv_id": (F.min, lambda i: F.col("conv_id")),
            "ended": (F.sum, lambda i: (F.col("final") & (F.size("nodes") == i + 1)).cast("long")),
            "words_left": (F.sum, left),
        }), "conversation-nodes")
        # of the nodes below another, each belongs to the smallest conversation through it
        owners = nodes.groupBy("conv_id").agg(
            F.sum("words").alias("own"), F.max((F.col("ended") == F.col("n_convs")).cast("long")).alias("leaf"))
        below = _fold(blocks.join(owners, "conv_id"), block_turns, {
            "distinct_words": (F.sum, lambda i: F.least(F.col("own"), left(i))),
            "n_leaves": (F.sum, lambda i: F.col("leaf")),
        }).select(*NODE, "distinct_words", "n_leaves")

        zero = F.lit(0).cast("long")
        ends = blocks.where("final").select(F.element_at("nodes", -1).alias("node"), "conv_id").select(
            *[f"node.{c}" for c in NODE], "conv_id").unionByName(silent.select(*[zero.alias(c) for c in NODE], "conv_id"))
        top = members.unionByName(silent).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")).first()
        sums = nodes.agg(
            F.count_if(F.col("depth") == 1).alias("children"), F.count_if(F.col("ended") == F.col("n_convs")).alias("leaves"),
            F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("words")), zero).alias("saved")).first()
        root = spark.createDataFrame(
            [(0, 0, 0, top["first"], None, top["n"], sums["children"], max(sums["leaves"], 1), sums["saved"])] if top["n"] else [],
            "depth long, a long, b long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")

        parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
        children = nodes.where("depth > 1").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
        above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                             F.col("conv_id").alias("parent_conv_id"))
        trie = (
            nodes.join(below, NODE).join(children, NODE, "left").join(above, ["depth", "parent_a", "parent_b"], "left")
            .select(*NODE, "conv_id", F.coalesce("parent_conv_id", F.lit(top["first"])).alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                    (F.col("words_left") - F.col("distinct_words")).alias("saved_tokens"))
            .unionByName(root).join(_digests(ends), NODE, "left")
        )
        return written(trie.select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "conversation-trie", result=True)
