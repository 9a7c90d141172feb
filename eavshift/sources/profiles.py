"""Binding a stored wide table to the fixed record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.spec import PROFILE_SPEC, MigrationSpec


class SchemaMismatchError(ValueError):
    """A stored table lacks a record column or stores it with another type."""


def bind_schema(df: DataFrame, spec: MigrationSpec = PROFILE_SPEC) -> DataFrame:
    """Select the spec's columns by name, in record order, checking each type.

    Columns are matched by name, never by position. A missing column or a
    column of another type raises :class:`SchemaMismatchError` instead of
    silently producing nulls. Extra stored columns are dropped.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in spec.columns if c not in stored]
    if missing:
        raise SchemaMismatchError(f"stored table lacks record columns: {missing}")
    wrong = [
        f"{c}: stored {stored[c].simpleString()}, expected {spec.column_type(c).simpleString()}"
        for c in spec.columns
        if stored[c] != spec.column_type(c)
    ]
    if wrong:
        raise SchemaMismatchError("stored columns have the wrong type: " + "; ".join(wrong))
    return df.select(*[F.col(c) for c in spec.columns])


def scan_profiles(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    spec: MigrationSpec = PROFILE_SPEC,
) -> DataFrame:
    """Read a profile store through any Spark data source and bind its schema.

    Parquet is the default; a keyed store such as Cassandra is read by passing
    its format name and options when its connector is on the classpath.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return bind_schema(df, spec)
