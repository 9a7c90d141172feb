"""Progress, resume points and offsets.

Progress is recorded per batch of ascending legacy ids, as the highest key
whose batch was fully written. That replaces the original match counter, which
counted matches but was used as an offset into all mappings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavshift.operators.resolve import matched_mappings

# Batches per block in the two-level running sum.
RUNNING_SUM_BLOCK = 4096


def running_sum(df: DataFrame, order: str, value: str, out: str, block: int = RUNNING_SUM_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with ``order`` at or below this row's.

    ``order`` is an integral, unique column. A single global window would pull
    every row into one task; instead rows are cut into blocks of ``block``
    consecutive ``order`` values. Each block is summed within itself (one task
    per block), and only the per-block totals (one row per block) are summed in
    order, then added back.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    b = df.withColumn("_blk", blk)
    totals = b.groupBy("_blk").agg(F.sum(value).alias("_blk_total"))
    before = totals.select(
        "_blk",
        F.coalesce(
            F.sum("_blk_total").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    within = b.withColumn(
        "_within",
        F.sum(value).over(Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)),
    )
    return within.join(before, "_blk").withColumn(out, (F.col("_before") + F.col("_within")).cast("bigint")).drop(
        "_blk", "_before", "_within"
    )


def batch_of(legacy_id: Column | str, width: int) -> Column:
    c = F.col(legacy_id) if isinstance(legacy_id, str) else legacy_id
    return F.floor(c / F.lit(width)).cast("bigint")


def progress_by_batch(id_map: DataFrame, profiles: DataFrame, width: int = 100, key: str = "userid") -> DataFrame:
    """Per batch floor(legacy_id / width): high key, mapped rows, matches and the running match count."""
    rows = id_map.select("legacy_id", "profile_id", "username").distinct()
    seen = rows.groupBy(batch_of("legacy_id", width).alias("batch_id")).agg(
        F.max("legacy_id").alias("high_key"), F.count(F.lit(1)).alias("mapped")
    )
    hits = (
        matched_mappings(id_map, profiles, key)
        .groupBy(batch_of("legacy_id", width).alias("batch_id"))
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    per_batch = seen.join(hits, "batch_id", "left").select(
        "batch_id", "high_key", "mapped", F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched")
    )
    return running_sum(per_batch, "batch_id", "matched", "running_matched").select(
        "batch_id", "high_key", "mapped", "matched", "running_matched"
    )


def latest_per_job(marks: DataFrame) -> DataFrame:
    """Each job's ledger row with the highest batch_id (copies are interchangeable)."""
    winner = F.max_by(F.struct("batch_id", "high_key", "snapshot", "recorded_at"), F.col("batch_id"))
    return marks.groupBy("job").agg(winner.alias("w")).select(
        "job", "w.batch_id", "w.high_key", "w.snapshot", "w.recorded_at"
    )


def ledger_anomalies(marks: DataFrame) -> DataFrame:
    """Per job: stored rows, distinct batches, repeated rows, gaps, non-growing keys, batches without snapshot."""
    cols = ["job", "batch_id", "high_key", "snapshot", "recorded_at"]
    per_job = marks.groupBy("job").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.max("batch_id").alias("_max_batch"),
    )
    distinct_rows = marks.select(*cols).distinct().groupBy("job").agg(F.count(F.lit(1)).alias("_distinct"))
    per_batch = marks.groupBy("job", "batch_id").agg(
        F.max("high_key").alias("_high"), F.count("snapshot").alias("_snapshots")
    )
    prev = F.lag("_high").over(Window.partitionBy("job").orderBy("batch_id"))
    flags = per_batch.select(
        "job",
        "batch_id",
        F.when(prev.isNotNull() & ~(F.col("_high") > prev), F.lit(1)).otherwise(F.lit(0)).alias("_ng"),
        F.when(F.col("_snapshots") == 0, F.lit(1)).otherwise(F.lit(0)).alias("_ns"),
        F.when(F.col("batch_id") >= 0, F.lit(1)).otherwise(F.lit(0)).alias("_in_range"),
    ).groupBy("job").agg(
        F.sum("_ng").alias("not_growing"), F.sum("_ns").alias("no_snapshot"), F.sum("_in_range").alias("_present")
    )
    return (
        per_job.join(distinct_rows, "job").join(flags, "job")
        .select(
            "job",
            F.col("rows").cast("bigint"),
            F.col("batches").cast("bigint"),
            (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated"),
            F.greatest(F.col("_max_batch") + 1 - F.col("_present"), F.lit(0)).cast("bigint").alias("gaps"),
            F.col("not_growing").cast("bigint"),
            F.col("no_snapshot").cast("bigint"),
        )
    )


def skip_first(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """All rows of ``df`` after the first ``n`` in ``order``, without gathering rows into one task.

    The rows are range-sorted across partitions and numbered within each
    partition; the sorted, numbered rows are checkpointed so that every later
    use sees the same partitions. Per-partition counts (one row per partition)
    give each partition's starting rank.
    """
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = numbered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_p",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    rank = F.col("_start") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        numbered.withColumn("_p", part)
        .join(starts, "_p")
        .where(rank >= F.lit(n))
        .drop("_p", "_start", "_mid")
    )


# Accuracy of the quantile sketch that places batch boundaries: rank error at most 1/accuracy.
BOUNDARY_ACCURACY = 10_000


def key_range_batches(rows: DataFrame, key: str = "legacy_id", batches: int = 10,
                      accuracy: int = BOUNDARY_ACCURACY) -> DataFrame:
    """Cut ``key`` into at most ``batches`` ascending ranges holding about equal numbers of ``rows``.

    Boundaries are approximate quantiles of ``key`` over the rows (one
    mergeable sketch, at most ``batches - 1`` values reach the driver); the
    per-batch figures are exact. A key is never split, so a key holding many
    rows makes its batch larger rather than being cut. Returns batch, low_key,
    high_key, keys and rows, with batch numbers counting from 0 without gaps.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    keyed = rows.where(F.col(key).isNotNull())
    quantiles = [i / batches for i in range(1, batches)]
    cuts = []
    if quantiles:
        found = keyed.agg(F.percentile_approx(F.col(key), quantiles, accuracy)).first()[0]
        cuts = sorted(set(found or []))
    per_key = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + (F.col(key) > F.lit(cut)).cast("int")
    ranges = per_key.withColumn("_b", batch).groupBy("_b").agg(
        F.min(key).alias("low_key"), F.max(key).alias("high_key"),
        F.count(F.lit(1)).cast("bigint").alias("keys"), F.sum("_n").cast("bigint").alias("rows"),
    )
    numbered = Window.orderBy("_b")
    return ranges.select((F.row_number().over(numbered) - 1).cast("bigint").alias("batch"),
                         "low_key", "high_key", "keys", "rows")
