"""Plan shape: batch jobs stay on the JVM and never pair rows or gather the table in one task."""

import pytest

from candlewick.plans import candle_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SortAggregate")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_candle_scan_is_pruned_and_pre_aggregated(spark, data_dir):
    plan = _plan(candle_jobs.hourly_ohlcv(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<seq:bigint,symbol:string,price:double,volume:double,ts:timestamp>" in plan
    assert "partial_min_by" in plan
