"""Sinks: immutable table snapshots, the progress ledger and a keyed record store.

Parquet has no transactional upsert, and overwriting a path that is being read
deletes the data before the read finishes. So every write of a whole table goes
to a new snapshot folder, and readers trust only snapshots that a ledger row
names. The ledger row is appended after the snapshot is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("high_key", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder (failing if it exists) and return the read-back table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder that may not exist yet; absent means empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class ProgressLedger:
    """An append-only ledger of finished batches.

    ``seed`` is an earlier ledger (for instance one left by previous runs); the
    rows appended by this process go to ``path``. A job resumes above the
    highest ``high_key`` recorded for it.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.seed = seed

    def read(self) -> DataFrame:
        own = read_optional(self.spark, self.path, LEDGER_SCHEMA)
        if self.seed is None:
            return own
        return self.seed.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA]).unionByName(own)

    def resume_point(self, job: str) -> tuple[int | None, int]:
        """(highest recorded high_key or None, next batch_id) for ``job``."""
        row = (
            self.read()
            .where(F.col("job") == F.lit(job))
            .agg(F.max("high_key").alias("h"), F.max("batch_id").alias("b"))
            .first()
        )
        high = None if row is None or row["h"] is None else int(row["h"])
        nxt = 0 if row is None or row["b"] is None else int(row["b"]) + 1
        return high, nxt

    def append(self, job: str, batch_id: int, high_key: int | None, snapshot: str | None) -> DataFrame:
        """Append one row; call only after the batch's data is written."""
        now = dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame(
            [(job, int(batch_id), None if high_key is None else int(high_key), snapshot, now)],
            LEDGER_SCHEMA,
        )
        row.coalesce(1).write.mode("append").parquet(self.path)
        return row

    def append_batches(self, job: str, batches: DataFrame, snapshot: str) -> None:
        """Append one row per row of ``batches(batch_id, high_key)``; call only after ``snapshot`` is written."""
        batches.select(
            F.lit(job).alias("job"), "batch_id", "high_key", F.lit(snapshot).alias("snapshot"),
            F.current_timestamp().alias("recorded_at"),
        ).write.mode("append").parquet(self.path)


class KeyedStore:
    """A record store in which writing a record replaces the stored one with the same key.

    With a keyed database connector (``fmt`` such as ``org.apache.spark.sql.cassandra``)
    ``put`` is a plain append, which the store applies as an upsert by primary
    key. The default Parquet form is a base table plus one generation folder
    per ``put``, holding only the records written; ``read`` resolves each key to
    the record of its latest generation.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, base: DataFrame | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.base = base
        self.fmt = fmt
        self.options = dict(options or {})

    def put(self, records: DataFrame) -> None:
        if self.fmt != "parquet":
            records.write.format(self.fmt).options(**self.options).mode("append").save()
            return
        schema = T.StructType(records.schema.fields + [T.StructField("generation", T.IntegerType())])
        last = read_optional(self.spark, self.path, schema).agg(F.max("generation")).first()[0]
        generation = (last or 0) + 1
        records.write.mode("errorifexists").parquet(f"{self.path}/generation={generation:06d}")

    def read(self, schema: T.StructType) -> DataFrame:
        if self.fmt != "parquet":
            stored = self.spark.read.format(self.fmt).options(**self.options).load()
            return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema])
        gen_schema = T.StructType(schema.fields + [T.StructField("generation", T.IntegerType())])
        layers = read_optional(self.spark, self.path, gen_schema)
        if self.base is not None:
            layers = self.base.select(*schema.names, F.lit(0).alias("generation")).unionByName(layers)
        cols = [c for c in schema.names if c != self.key]
        latest = layers.groupBy(self.key).agg(F.max_by(F.struct(*cols), F.col("generation")).alias("r"))
        return latest.select(*[F.col(self.key) if c == self.key else F.col(f"r.{c}").alias(c)
                               for c in schema.names])
