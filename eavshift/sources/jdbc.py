"""Parallel JDBC reads of the ID map and the legacy attribute table.

Both readers split the read into ``num_partitions`` ranges of ``legacy_id`` so
that every executor reads its own slice and no machine receives all rows. The
bounds come from a ``min``/``max`` query that the database evaluates. Spark's
range partitioning adds ``OR legacy_id IS NULL`` to the first range, so rows
with a null key are read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_MAP_COLUMNS = ("legacy_id", "profile_id", "username")
ATTRIBUTE_COLUMNS = ("legacy_id", "fieldid", "value", "seq", "changed_at")


def bounds_query(relation: str, column: str) -> str:
    """The query for the key's range; ``relation`` is a table name or a subquery with its own alias."""
    return f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}"


def _bounds(spark: SparkSession, url: str, relation: str, column: str,
            properties: dict[str, str]) -> tuple[int, int] | None:
    row = (
        spark.read.format("jdbc")
        .options(url=url, **properties)
        .option("query", bounds_query(relation, column))
        .load()
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_partitioned(
    spark: SparkSession,
    url: str,
    relation: str,
    column: str = "legacy_id",
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``relation`` (a table name or a parenthesised, aliased subquery) in ranges of ``column``."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").options(url=url, dbtable=relation, fetchsize=str(fetch_size), **props)
    bounds = _bounds(spark, url, relation, column, props)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, min(num_partitions, hi - lo + 1))))
        .load()
    )


def id_map_subquery(table: str = "legacy_users", id_column: str = "legacy_id",
                    target_column: str = "profile_id", name_column: str = "username") -> str:
    """The subquery the database evaluates: the target id is cast to text there."""
    return (
        f'(SELECT {id_column} AS legacy_id, CAST({target_column} AS VARCHAR(64)) AS profile_id, '
        f'{name_column} AS username FROM {table}) id_map'
    )


def scan_id_map(spark: SparkSession, url: str, table: str = "legacy_users",
                num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """The ID map, with ``profile_id`` as the canonical text of the stored id."""
    df = read_partitioned(spark, url, id_map_subquery(table), "legacy_id", num_partitions, properties)
    return df.select(
        F.col("legacy_id").cast("bigint").alias("legacy_id"),
        F.col("profile_id").cast("string").alias("profile_id"),
        F.col("username").cast("string").alias("username"),
    )


def scan_attributes(spark: SparkSession, url: str, table: str = "profile_attributes",
                    num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """The legacy attribute table with its declared types, values verbatim."""
    df = read_partitioned(spark, url, table, "legacy_id", num_partitions, properties)
    return df.select(
        F.col("legacy_id").cast("bigint").alias("legacy_id"),
        F.col("fieldid").cast("bigint").alias("fieldid"),
        F.col("value").cast("string").alias("value"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col("changed_at").cast("timestamp").alias("changed_at"),
    )
