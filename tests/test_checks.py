"""Intake and output checks fail loudly on made-up broken tables instead of passing nulls on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import rows as R
from eavshift.operators.validate import ValidationError, compare_tables, require_zero, target_key_report
from eavshift.sources.profiles import SchemaMismatchError, bind_schema
from eavshift.spec import PROFILE_COLUMNS


def _profiles(spark):
    return spark.createDataFrame(R.profile_rows(), R.PROFILE_SCHEMA)


def test_schema_binds_by_name_not_position(spark):
    stored = _profiles(spark)
    shuffled = stored.select(*reversed(PROFILE_COLUMNS), F.lit("x").alias("extra"))
    got = bind_schema(shuffled)
    assert got.columns == list(PROFILE_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)


def test_schema_rejects_missing_and_mistyped_columns(spark):
    stored = _profiles(spark)
    with pytest.raises(SchemaMismatchError, match="lacks"):
        bind_schema(stored.drop("gender"))
    with pytest.raises(SchemaMismatchError, match="terms"):
        bind_schema(stored.withColumn("terms", F.col("terms").cast("string")))


def test_broken_keys_stop_the_job(spark):
    stored = _profiles(spark)
    ok = target_key_report(stored)
    assert require_zero(ok, ["null_keys", "repeated_keys"], "key check") is ok
    repeated = stored.unionByName(stored.where(F.col("userid") == "u1"))
    with pytest.raises(ValidationError, match="repeated_keys"):
        require_zero(target_key_report(repeated), ["null_keys", "repeated_keys"], "key check")
    nulled = stored.withColumn("userid", F.when(F.col("userid") == "u2", None).otherwise(F.col("userid")))
    with pytest.raises(ValidationError, match="null_keys"):
        require_zero(target_key_report(nulled), ["null_keys", "repeated_keys"], "key check")


def test_verification_shuffles_no_texts_and_still_sees_every_change(spark):
    stored = _profiles(spark)
    none = stored.limit(0)
    plan = compare_tables(stored, stored, none)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join FullOuter"):]
    assert "sha2" in joined and "sha2" not in plan[:plan.index("Join FullOuter")]

    def changes(before, after):
        row = compare_tables(before, after, none).first()
        return row["carried_changed"], row["untouched_changed"]

    one = stored.where("userid = 'u1'")
    named = lambda first, last: one.withColumns({"firstname": F.lit(first).cast("string"), "lastname": F.lit(last).cast("string")})
    assert changes(stored, stored) == (0, 0)
    assert changes(named(None, "a"), named("", "a")) == changes(named("a", None), named(None, "a")) == (1, 1)
    assert changes(named("ab", "c"), named("a", "bc")) == changes(named("-", None), named(None, "-")) == (1, 1)
    assert changes(one, one.withColumn("terms", F.lit(None).cast("boolean"))) == (1, 1)
    assert changes(one, one.withColumn("gender", F.lit("x"))) == (0, 1)
    twice = compare_tables(one.unionByName(one), one.unionByName(named("x", "y")), one).first()
    assert tuple(twice) == (4, 4, 0, 0, 2, 0, 1)  # repeated keys meet each other
    keyless = one.withColumn("userid", F.lit(None).cast("string"))
    assert tuple(compare_tables(keyless, keyless, none).first()) == (1, 1, 1, 1, 0, 0, 0)
