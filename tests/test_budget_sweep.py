"""The budget sweep equals one full allocation per budget (brute force)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tables import EDGE_LINES, EDGE_ORDERS, write_tables

from retainwise.operators import allocation as al
from retainwise.plans.decisions import DecisionRun


def _brute_force(best, budgets):
    out = {}
    for b in budgets:
        rows = al.allocation(best, b).where("is_selected").collect()
        cost = sum(r["offer_cost"] for r in rows)
        value = sum(r["expected_value"] for r in rows)
        out[b] = (len(rows), cost, value)
    return out


def _check(best, budgets):
    got = {r["budget"]: r for r in al.budget_sweep(al.allocation(best, 0.0), budgets).collect()}
    want = _brute_force(best, budgets)
    assert sorted(got) == sorted(float(b) for b in budgets)
    for b, (n, cost, value) in want.items():
        row = got[float(b)]
        assert row["n_selected"] == n, b
        assert row["total_cost"] == pytest.approx(cost, abs=1e-5)
        assert row["total_net_ev"] == pytest.approx(value, abs=1e-5)


def test_sweep_on_the_edge_fixture(spark, tmp_path):
    write_tables(str(tmp_path), EDGE_ORDERS, EDGE_LINES)
    run = DecisionRun(spark, str(tmp_path))
    _check(run.best, [0.0, 30.5, 100.0, 140.5, 150.5, 1000.0])


def test_sweep_with_negative_costs_and_ties(spark):
    # Made-up offers: some costs are negative, so the running cost is not monotone.
    rng = random.Random(4)
    rows = [
        (f"p{i:03d}", dt.date(2022, 1, 1), "free_shipping", round(rng.uniform(0.5, 30), 2), round(rng.uniform(-5, 40), 2))
        for i in range(300)
    ]
    best = spark.createDataFrame(
        rows, "customer_unique_id string, anchor_date date, offer_type string, expected_value double, offer_cost double"
    ).withColumn("ev_per_cost", F.try_divide(F.col("expected_value"), F.col("offer_cost")))
    _check(best, [0.0, 50.0, 200.0, 1000.0, 3000.0, 10000.0])
