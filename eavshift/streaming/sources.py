"""Reading a landing folder of Parquet files as a stream.

A change feed lands as Parquet files in a folder; the file source tracks which
files each micro-batch took in its offset log, so a restarted query neither
skips nor repeats a file. A single Parquet file is streamed through its parent
folder with a file-name filter, since the file source only lists folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` (a folder or one file).

    The schema is taken from the files present at start, as the file source
    needs a fixed schema. ``files_per_batch`` bounds how many new files one
    micro-batch takes, which bounds its memory on a large backlog.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if _is_folder(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")
