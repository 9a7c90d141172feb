"""Small hand-built inputs, made up for the tests, with the awkward cases the jobs must handle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from eavshift.sources.tables import MigrationInputs
from eavshift.spec import LEGACY_FIELDS, PROFILE_COLUMNS, PROFILE_SCHEMA

ID_MAP_SCHEMA = "legacy_id bigint, profile_id string, username string"
ATTR_SCHEMA = "legacy_id bigint, fieldid bigint, value string, seq bigint, changed_at timestamp"
FIELD_SCHEMA = "fieldid bigint, attribute string"

T0 = dt.datetime(2012, 1, 1, 12, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up profile ids; 'u3' has no mapping, 'u4' is targeted by two legacy ids.
PROFILES = [
    dict(userid="u1", biography="old bio", title="Mr", homecountry="FR", currentcountry="FR",
         hometown="Lyon", timezone="CET", imageurl="x.png", username="one", terms=True,
         creationdate="2010-01-01 00:00:00", lastupdated="2011-01-01 00:00:00"),
    dict(userid="u2", gender="m", location="  Oslo ", username="two", terms=False),
    dict(userid="u3", biography="kept", username="three"),
    dict(userid="u4", title="", username="four", terms=True),
]

ID_MAP = [
    (10, "u1", "One"),
    (10, "u1", "One"),          # repeated row
    (11, "u4", "four-a"),
    (12, "u4", "four-b"),       # second legacy id for u4
    (13, "U2", "upper"),        # upper case: matches nothing
    (14, " u2", "padded"),      # padded: matches nothing
    (15, None, "no target"),
    (16, "u2", " Two "),
    (17, "missing", "gone"),    # target does not exist
    (18, "u2", "shared"),       # legacy 18 has no attribute rows
]

ATTRS = [
    (10, 8, "bio v1", 1, at(0)),
    (10, 8, "bio v2", 5, at(5)),
    (10, 8, None, 9, at(9)),            # later null keeps the older non-null value in merge mode
    (10, 5009, "DE", 2, at(-48)),       # late row: earlier changed_at than seq 1
    (10, 5009, "DE", 2, at(-48)),       # repeated delivery
    (11, 1, "Dr", 3, at(3)),
    (12, 5006, "", 4, at(4)),           # '' counts as a value and legacy 12 > 11
    (12, 12, "Bergen\nNorway", 6, at(6)),
    (16, 5001, "f", 7, at(7)),
    (16, 5002, "1990-02-03", 8, at(8)),
    (16, 5002, "not a date", 2, at(10)),
    (None, 8, "orphan null id", 20, at(20)),
    (17, 8, "unmatched", 21, at(21)),
    (99, 8, "no mapping", 22, at(22)),
]

# Rows that stop a backfill: a null and an unknown field id of matched users.
BAD_ATTRS = [
    (16, None, "null field", 30, at(30)),
    (11, 9999, "unknown field", 31, at(31)),
    (11, 9999, "unknown field", 31, at(31)),
]


def profile_rows():
    out = []
    for p in PROFILES:
        out.append(tuple(p.get(c) for c in PROFILE_COLUMNS))
    return out


def inputs(spark: SparkSession, with_bad: bool = False) -> MigrationInputs:
    attrs = ATTRS + (BAD_ATTRS if with_bad else [])
    return MigrationInputs(
        id_map=spark.createDataFrame(ID_MAP, ID_MAP_SCHEMA),
        attributes=spark.createDataFrame(attrs, ATTR_SCHEMA),
        profiles=spark.createDataFrame(profile_rows(), PROFILE_SCHEMA),
        fields=spark.createDataFrame(list(LEGACY_FIELDS), FIELD_SCHEMA),
    )


def write_folder(spark: SparkSession, folder: str, with_bad: bool = False) -> str:
    """Write the rows as a folder of ``<table>.parquet`` tables and return it."""
    inp = inputs(spark, with_bad)
    inp.id_map.write.parquet(f"{folder}/legacy_users.parquet")
    inp.attributes.write.parquet(f"{folder}/profile_attributes.parquet")
    inp.profiles.write.parquet(f"{folder}/user_profiles.parquet")
    inp.fields.write.parquet(f"{folder}/profile_fields.parquet")
    marks = spark.createDataFrame(
        [("backfill", 0, 12, None, at(100))],
        T.StructType([
            T.StructField("job", T.StringType()), T.StructField("batch_id", T.LongType()),
            T.StructField("high_key", T.LongType()), T.StructField("snapshot", T.StringType()),
            T.StructField("recorded_at", T.TimestampType()),
        ]),
    )
    marks.write.parquet(f"{folder}/resume_marks.parquet")
    return folder
