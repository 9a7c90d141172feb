"""Sinks for stream outputs and the readers that turn them back into tables.

Two sink shapes:

* an **append table**, the Parquet file sink: each micro-batch's new rows are
  committed once through the sink's own log, so a restarted query never writes
  a row twice and a batch reader sees only committed files;
* a **changelog** for aggregations in update mode: every micro-batch writes the
  keys it changed to a new ``batch_id=N/attempt=...`` folder. A batch re-run
  after a failure restores the same state from the checkpoint and writes the
  same rows again, so attempts of one batch never disagree and nothing is ever
  overwritten or removed. The current table is each key's row from its highest
  batch id (merge on read).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_ID = "batch_id"
ATTEMPT = "attempt"


def run_available(writer: DataStreamWriter, checkpoint: str, once: bool = True) -> None:
    """Start ``writer`` with its position and state kept under ``checkpoint``.

    With ``once`` the query takes everything available, in as many micro-batches
    as the source limits allow, and stops: the shape of a scheduled incremental
    run. Otherwise it keeps running until stopped. Restarting with the same
    checkpoint resumes after the last committed micro-batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()


def append_table(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append the stream's rows to a Parquet table at ``path``, exactly once."""
    return stream.writeStream.format("parquet").outputMode("append").option("path", path)


def changelog(stream: DataFrame, path: str) -> DataStreamWriter:
    """Write each micro-batch's updated keys to a new ``path/batch_id=N/attempt=...`` folder (update mode)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{path}/{BATCH_ID}={batch_id}/{ATTEMPT}={attempt}")

    return stream.writeStream.outputMode("update").foreachBatch(write_batch)


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a changelog: for each key, its row of the highest batch id.

    One partial aggregate per key before the shuffle; no batch is read whole
    into one task.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c not in (BATCH_ID, ATTEMPT)]
    latest = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
