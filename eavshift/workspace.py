"""Where jobs write their snapshots, ledgers, audits and stream checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a run never
writes over its inputs or over another run's output. Only a local session
without that setting gets a private temporary folder; a cluster session
without it is an error, as a machine-local folder would not survive the loss
of an executor.

Tables that a job writes only to read them again are removed by ``cleared``,
when what they served is written.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="eavshift-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/eavshift/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, result: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder, so later steps neither recompute it nor need its executors.

    Within ``cleared`` the table goes when the block ends; the ``result`` of a
    block outlives it, and goes with the next block around it, if there is one.
    The columns ``by`` divide the table into folders, so a filter on them reads only its own.
    """
    path = new_run_folder(df.sparkSession, name)
    owners = _scopes.get()[:-1] if result else _scopes.get()
    if owners:
        owners[-1].append(path)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cleared(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``written`` makes within the block, at its end. Nothing that reads them may be left over."""
    made: list[str] = []
    token = _scopes.set((*_scopes.get(), made))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set the session's ``values`` within the block, and what they were before at its end."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
