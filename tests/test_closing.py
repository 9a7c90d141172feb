"""Reading dates and times from text, and the typed profile table."""

from __future__ import annotations

import datetime as dt

import pytest

import rows as R
from eavshift.jobs.closing import legacy_archive, typed_profiles, undo_migration
from eavshift.jobs.runs import upsert_snapshot
from eavshift.operators.texttime import read_date, read_time
from eavshift.sources.tables import load_inputs

DATES = {
    " 1990-02-28 ": (1990, 2, 28), "03/04/1985": (1985, 4, 3), "31/02/1990": None, "1990-02-30": None, "0000-01-01": None,
    "1990": None, "03/04/85": None, "": None, " ": None, "1990-2-3": None, "1990-01-01\n": None, "١٩٩٠-01-01": None, None: None,
}
TIMES = {
    "2015-06-07 08:09:10": (2015, 6, 7, 8, 9, 10), " 2015-06-07T08:09:10Z": (2015, 6, 7, 8, 9, 10), "0": (1970, 1, 1),
    "1433664550000": (2015, 6, 7, 8, 9, 10), "2015-06-07 24:00:00": None, "2015-02-29 00:00:00": None, "2015-06-07 08:09:10Z": None,
    "2015-06-07T08:09:10": None, "2015-06-07 08:09:60": None, "9" * 40: None, "253402300800000": None, "-1": None, "soon": None, None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates_and_times_in_text(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = spark.createDataFrame([(t,) for t in DATES], "t string").select("t", read_date("t").alias("d")).collect()
        times = spark.createDataFrame([(t,) for t in TIMES], "t string").selectExpr("t", "t as u").select(
            "t", read_time("u").cast("double").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["t"]: r["d"] for r in days} == {t: d and dt.date(*d) for t, d in DATES.items()}
    assert {r["t"]: r["s"] for r in times} == {t: d and dt.datetime(*d, tzinfo=dt.UTC).timestamp() for t, d in TIMES.items()}


def test_typed_table_has_the_rest_verbatim(spark, data_dir):
    typed, plain = typed_profiles(spark, f"{data_dir}/odd"), upsert_snapshot(spark, f"{data_dir}/odd")
    assert dict(typed.dtypes)["birthdate"] == "date" and dict(typed.dtypes)["lastupdated"] == "timestamp"
    same = [c for c in plain.columns if c not in ("birthdate", "creationdate", "lastupdated")]
    assert typed.select(same).exceptAll(plain.select(same)).count() == 0 and typed.count() == plain.count()
    joined = typed.alias("t").join(plain.alias("p"), "userid")
    for c in ("birthdate", "creationdate", "lastupdated"):
        assert joined.where(f"(p.{c} is not null and t.{c} is null) <> array_contains(unreadable, '{c}')").count() == 0


def test_the_archive_is_worked_out_once(spark, tmp_path):
    told = legacy_archive(spark, R.write_folder(spark, f"{tmp_path}/tables"), str(tmp_path))
    plan = told._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan  # read back, not computed again
    left = told.where("outcome <> 'migrated'")
    archive = spark.read.parquet(f"{tmp_path}/archive").select(left.columns)
    assert 0 < left.count() == archive.count() < told.count() and left.exceptAll(archive).count() == 0


def test_undo_keeps_what_changed_since(spark, data_dir):
    before, migrated = load_inputs(spark, f"{data_dir}/odd").profiles, upsert_snapshot(spark, f"{data_dir}/odd")
    rows = lambda df: {r["userid"]: r.asDict() for r in df.select(*migrated.columns).collect()}
    assert rows(undo_migration(before, migrated, migrated)) == rows(before)
    live = rows(migrated)
    ids = sorted(live)
    for i in ids[:20]:
        live[i] = live[i] | {"location": "edited", "title": None}
    for i in ids[20:40]:
        del live[i]
    live["new"] = dict.fromkeys(migrated.columns) | {"userid": "new"}
    old, new = rows(before), rows(migrated)
    want = {i: {c: old[i][c] if i in new and v == new[i][c] else v for c, v in row.items()} for i, row in live.items()}
    undone = undo_migration(before, migrated, spark.createDataFrame([tuple(r[c] for c in migrated.columns) for r in live.values()], migrated.schema))
    assert rows(undone) == want == rows(undo_migration(before, migrated, undone))
