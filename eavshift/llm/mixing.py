"""Mixing sources to target weights: each source's budget of words is met by a subset sum over document lengths.

Documents are counted by source and exact length. A source's whole rounds take
every document once; what is left of its budget is spread over all lengths in
proportion, and the last words are fitted by bounded-knapsack dynamic
programming. A source of few documents, whose budget that misses, may repeat
some of them more often than others. Which documents of a length are taken is
decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavshift.workspace import written

FIT_WORDS = 1 << 16  # the dynamic programme covers budgets up to this; more is first filled with the longest documents
HASH_BUCKETS = 1024
NEAR = 0.005  # a budget missed by more than this share is fitted again with uneven repeats


def targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Each source's share of all words by weight, none above ``most`` times its size; the excess is reshared."""
    out = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i % len(weights)] for i in open_)
        full = [i for i in open_ if unit * weights[i % len(weights)] > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i % len(weights)]
            left -= out[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def fit(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length (ascending, above 0) to take so that their words come nearest below the budget."""
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    take, used, passed = [], 0, 0
    for n, c in zip(lengths, counts):  # all lengths in proportion
        passed += n * c
        take.append(min(c, max(0, (budget * passed // total - used) // n)))
        used += n * take[-1]
    left = budget - used
    for i in reversed(range(len(lengths))):
        if left > FIT_WORDS:
            more = min(counts[i] - take[i], left // lengths[i])
            take[i], left = take[i] + more, left - more * lengths[i]
    for i, n in enumerate(lengths):  # put some of each length back, for more sums to choose from
        back = min(take[i], 16, (FIT_WORDS - left) // n) if left < FIT_WORDS else 0
        take[i], left = take[i] - back, left + back * n
    left = min(left, FIT_WORDS)
    reach, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in reversed(range(len(lengths))):
        spare, bundle = min(counts[i] - take[i], left // lengths[i]), 1
        while spare > 0 and not reach >> left & 1:
            bundle = min(bundle, spare)
            after = reach | (reach << bundle * lengths[i]) & mask
            if after != reach:
                steps.append((i, bundle, reach))
            reach, spare, bundle = after, spare - bundle, bundle * 2
    at = reach.bit_length() - 1
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            take[i], at = take[i] + bundle, at - bundle * lengths[i]
    return take


def repeats(lengths: Sequence[int], counts: Sequence[int], budget: int, most: int) -> list[int]:
    """How many documents of each length to take, repeats counted, each up to ``most`` times.

    All documents are taken equally often or once more, unless that misses the
    budget by more than NEAR and uneven repeats come closer.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    rounds = min(most, budget // total) if total else 0
    more = fit(lengths, counts, budget - rounds * total) if rounds < most else [0] * len(counts)
    take = [rounds * c + m for c, m in zip(counts, more)]
    words = sum(n * t for n, t in zip(lengths, take))
    if budget - words > NEAR * budget:
        uneven = fit(lengths, [most * c for c in counts], budget)
        if sum(n * t for n, t in zip(lengths, uneven)) > words:
            return uneven
    return take


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """Add size, source_size, target and taken to ``docs(doc_id, text, source)``, replacing columns of those names.

    The sources, by code point with null last, get the weights in turn. size
    is the document's number of words (null text: 0), target its source's
    number of words in the mix, and taken the words the mix takes of the
    document: its size times 0 to ``most``. The same rows and seed give the
    same mix. Repeated rows are taken alike; rows without doc_id are told
    apart by their texts. One row per source is gathered on
    the driver.
    """
    added = ("size", "source_size", "target", "taken")
    docs = docs.select(*[c for c in docs.columns if c not in added],
                       F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("_draw"))
    spark = docs.sparkSession
    sized = written(docs.select("source", "size", "_draw"), "mix-sizes")
    sources = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                     key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in sources]
    goal = targets(sizes, weights, most)
    table = spark.createDataFrame(pa.table({  # rows of Python objects would need Python workers of their own kind
        "source": pa.array([name for name, _ in sources], pa.string()),
        "source_size": pa.array(sizes, pa.int64()), "target": pa.array(goal, pa.float64())}))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        n = rows["n"].to_numpy()
        take = np.asarray(repeats(rows["size"].tolist(), n.tolist(), round(float(rows["target"].iloc[0])), most), np.int64)
        return rows.assign(rounds=take // n, part=take % n)[["source", "size", "rounds", "part"]]

    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    lengths = (
        sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).alias("s")
        .join(table.alias("t"), same).select("s.*", "target")
        .groupBy("source").applyInPandas(plan, "source string, size long, rounds long, part long")
    )
    lengths = written(lengths, "mix-plan")

    # the hash below which just ``part`` documents of a length lie: first its bucket, then its place in the bucket
    bucket = F.floor((F.col("_draw") / 2.0**63 + 1) * (HASH_BUCKETS // 2))
    same = F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.size") == F.col("p.size"))
    parted = lengths.where("part > 0").alias("p")
    up_to = Window.partitionBy("source", "size").orderBy("bucket")
    counted = (
        sized.withColumn("bucket", bucket).groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("upto", F.sum("n").over(up_to)).alias("s")
        .join(parted, same).where("upto >= part and upto - n < part")
        .select("s.source", "s.size", "bucket", (F.col("part") - F.col("upto") + F.col("n")).alias("place"))
    )
    inside = Window.partitionBy("source", "size").orderBy("_draw")
    last = (
        sized.withColumn("bucket", bucket).alias("s")
        .join(counted.alias("p"), same & (F.col("s.bucket") == F.col("p.bucket")))
        .select("s.source", "s.size", "_draw", "place")
        .withColumn("at", F.row_number().over(inside)).where("at = place")
        .select("source", "size", F.col("_draw").alias("_last"))
    )
    chosen = lengths.alias("s").join(last.alias("p"), same, "left").select("s.source", "s.size", "rounds", "_last")
    return (
        docs.alias("s").join(F.broadcast(table).alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.*", "t.source_size", "t.target").alias("s")
        .join(written(chosen, "mix-choice").alias("p"), same, "left")
        .select("s.*", (F.col("s.size") * (
            F.coalesce("p.rounds", F.lit(0)) + F.coalesce((F.col("s._draw") <= F.col("p._last")).cast("long"), F.lit(0)))).alias("taken"))
        .drop("_draw")
    )
