"""Loading the migration's input tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eavshift.sources.store import LEDGER_SCHEMA, read_optional

ID_MAP = "legacy_users"
ATTRIBUTES = "profile_attributes"
PROFILES = "user_profiles"
FIELDS = "profile_fields"
MARKS = "resume_marks"
COUNTERS = "match_counters"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class MigrationInputs:
    """The five inputs of a migration, as lazy DataFrames.

    ``id_map``: legacy_id, profile_id, username.
    ``attributes``: legacy_id, fieldid, value, seq, changed_at.
    ``profiles``: the wide table, keyed by userid.
    ``fields``: fieldid, attribute (the dictionary).
    ``marks``: the progress ledger (job, batch_id, high_key, snapshot, recorded_at).
    """

    id_map: DataFrame
    attributes: DataFrame
    profiles: DataFrame
    fields: DataFrame
    marks: DataFrame | None = None


class FolderInputs:
    """The same inputs, each table bound when it is first used; an absent ledger is empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    @cached_property
    def id_map(self) -> DataFrame:
        return read_table(self._spark, self._folder, ID_MAP)

    @cached_property
    def attributes(self) -> DataFrame:
        return read_table(self._spark, self._folder, ATTRIBUTES)

    @cached_property
    def profiles(self) -> DataFrame:
        return read_table(self._spark, self._folder, PROFILES)

    @cached_property
    def fields(self) -> DataFrame:
        return read_table(self._spark, self._folder, FIELDS)

    @cached_property
    def marks(self) -> DataFrame:
        return read_optional(self._spark, table_path(self._folder, MARKS), LEDGER_SCHEMA)

    @cached_property
    def counters(self) -> DataFrame:
        """The match counters that the original job saved (job, matches)."""
        return read_optional(self._spark, table_path(self._folder, COUNTERS), "job string, matches bigint")


def load_inputs(spark: SparkSession, folder: str) -> FolderInputs:
    """The tables in ``folder`` (``<name>.parquet`` each); a job needs only those it reads."""
    return FolderInputs(spark, folder)
