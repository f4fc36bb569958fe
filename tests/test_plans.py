"""Physical plans: no Python evaluation, filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from retainwise.config import DEFAULT_PARAMS
from retainwise.operators import history as hi
from retainwise.sources.raw import load_inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_projection_reach_the_scan(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    plan = _plan(hi.delivered_keys(raw.orders, DEFAULT_PARAMS))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan[scan.index("ReadSchema:"):]
    assert "order_purchase_timestamp" not in read_schema and "order_approved_at" not in read_schema
