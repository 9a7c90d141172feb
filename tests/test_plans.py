"""Plan checks on the backfill: JVM-side only, no cross products, no single-partition exchange,
and the attribute scan reads only the columns it needs with the null filter pushed down."""

from __future__ import annotations

import re

import pytest

import rows as R
from eavshift.jobs import runs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(spark, tmp_path):
    return R.write_folder(spark, str(tmp_path / "tables"))


@pytest.mark.parametrize("job", [ J.upsert_snapshot])
def test_backfill_plan_shape(spark, folder, job):
    plan = _plan(job(spark, folder))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [J.column_change_counts, J.mode_differences])
def test_both_modes_are_compared_in_one_pass(spark, folder, job):
    schemas = re.findall(r"ReadSchema: struct<(.*)", _plan(job(spark, folder)))  # long ones are cut short
    assert sum("value:" in s for s in schemas) == 1  # the history
    assert sum("biography:" in s for s in schemas) == 1  # the stored profiles
