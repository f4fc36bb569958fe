"""Decisions as of other dates: each replay against a separate run that has only the orders of its time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tables import EDGE_LINES, EDGE_ORDERS, write_tables

from retainwise.config import DEFAULT_PARAMS
from retainwise.plans import policies
from retainwise.plans.decisions import DecisionRun

D = dt.date


def only_until(spark, source, folder, day):
    """The raw tables with the orders delivered by `day`."""
    for name in ("buyer_accounts", "order_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    orders = spark.read.parquet(f"{source}/shop_orders.parquet").where(F.to_date("order_delivered_customer_date") <= F.lit(day))
    orders.write.parquet(f"{folder}/shop_orders.parquet")
    return str(folder)


@pytest.mark.parametrize("name, budget, nth", [("sf0.01", 400.0, -1), ("odd", 10_000.0, 4)])
def test_replays_equal_separate_runs(spark, data_dir, tmp_path, name, budget, nth):
    params = DEFAULT_PARAMS.with_(budget=budget)
    source = f"{data_dir}/{name}"
    rows = {r["cutoff_date"]: r for r in policies.backtest(spark, source, params).collect()}
    spine = DecisionRun(spark, source, params).spine.where("order_date is not null").toPandas()
    assert min(rows) - dt.timedelta(days=92) < spine.order_date.min() and len(rows) >= 7
    for cutoff in [sorted(rows)[nth]]:
        run = DecisionRun(spark, only_until(spark, source, tmp_path / str(cutoff), cutoff), params)
        alloc = run.allocation.where("is_selected").join(run.features.select("customer_unique_id", "p0_60d_final"), "customer_unique_id").toPandas()
        anchored = {r["customer_unique_id"] for r in run.features.select("customer_unique_id").collect()}
        later = spine[(spine.order_date > cutoff) & (spine.order_date <= cutoff + dt.timedelta(days=60))]
        chosen, came = set(alloc.customer_unique_id), set(later.customer_unique_id)
        others = anchored - chosen
        row = rows[cutoff]
        assert (row["n_anchors"], row["n_selected"]) == (len(anchored), len(chosen)) and chosen
        assert row["total_cost"] == pytest.approx(alloc.offer_cost.sum()) and row["total_ev"] == pytest.approx(alloc.expected_value.sum())
        assert row["expected_rate"] == pytest.approx(alloc.p0_60d_final.mean())
        assert row["selected_rate"] == pytest.approx(len(chosen & came) / len(chosen))
        assert row["other_rate"] == (pytest.approx(len(others & came) / len(others)) if others else None)
        assert row["selected_revenue"] == pytest.approx(float(later[later.customer_unique_id.isin(chosen)].value_dec.sum()))


def test_quarters_without_anchors_have_a_row(spark, tmp_path):
    write_tables(str(tmp_path), EDGE_ORDERS, EDGE_LINES)
    rows = sorted(map(tuple, policies.decision_backtest(spark, str(tmp_path)).collect()))
    assert [r[0] for r in rows] == [D(2018, 3, 31), D(2018, 6, 30), D(2018, 9, 30)]
    # By March, only A and B have two orders, with the latest on March 3rd: 61 days after B's first and A's.
    assert rows[0][1] == 2 and rows[2][1] == 3
    write_tables(str(tmp_path), EDGE_ORDERS[:1], EDGE_LINES[:2], "")
    assert policies.decision_backtest(spark, str(tmp_path)).count() == 0


def test_no_decisions_without_past_anchors(spark, tmp_path):
    write_tables(str(tmp_path), EDGE_ORDERS[6:7], EDGE_LINES[7:8])
    assert policies.current_decisions(spark, str(tmp_path)).count() == 0
