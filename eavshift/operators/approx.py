"""Approximate profiles of large attribute histories: sketches instead of exact shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%, so an
# error of 5% is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch kept per group.
TRACKED_ITEMS = 10_000


def approx_distinct(df: DataFrame, group: str, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of distinct non-null ``value``s (mergeable, map-side)."""
    return df.groupBy(group).agg(F.approx_count_distinct(F.col(value), rsd).cast("double").alias(out))


def approx_quantiles(values: DataFrame, column: str, quantiles: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(quantile, value) rows from one distributed percentile sketch."""
    agg = values.agg(F.percentile_approx(F.col(column), quantiles, accuracy).alias("_q"))
    return agg.select(
        F.posexplode(F.col("_q")).alias("_i", "_v")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1).alias("quantile"),
        F.col("_v").cast("bigint").alias(column),
    )


def frequent_values(df: DataFrame, group: str, value: str, report_share: float = 0.0075) -> DataFrame:
    """Per group, the values holding at least ``report_share`` of its non-null rows, approximately.

    One aggregation keeps a frequent-items sketch and a row count per group.
    With TRACKED_ITEMS counters an estimate is off by well under 0.1% of the
    group's rows, so every value with 1% of them is reported and none with
    under 0.5% is.
    """
    most = int(1 / report_share) + 1
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.expr(f"approx_top_k(`{value}`, {most}, {TRACKED_ITEMS})").alias("_top"), F.count(F.lit(1)).alias("_n"))
        .select(group, "_n", F.explode("_top").alias("_t"))
        .where(F.col("_t.count") >= F.col("_n") * report_share)
        .select(group, F.col("_t.item").alias(value), F.col("_t.count").cast("bigint").alias("rows_estimate"))
    )
