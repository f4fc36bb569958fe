"""The decision on a hand-built fixture whose every number is worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from tables import EDGE_LINES, EDGE_ORDERS, write_tables

from retainwise.config import DEFAULT_PARAMS
from retainwise.operators import allocation as al
from retainwise.plans import jobs
from retainwise.plans.decisions import DecisionRun

D = dt.date


@pytest.fixture(scope="module")
def edge(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("edge"))
    write_tables(folder, EDGE_ORDERS, EDGE_LINES)
    return folder


@pytest.fixture(scope="module")
def run(spark, edge):
    return DecisionRun(spark, edge, DEFAULT_PARAMS)


def test_history_counts(run):
    assert run.delivered_rows.count() == 16
    assert run.spine.count() == 15
    fallback = {r["customer_type"]: r["avg_next_order_value"] for r in run.fallback_values.collect()}
    assert fallback == {"Repeat Customer": pytest.approx(700.0)}


def test_recency_boundary_is_not_churn(run):
    labels = {r["customer_unique_id"]: r for r in run.labels.collect()}
    assert labels["H"]["recency_days"] == 120 and labels["H"]["churn_flag"] == 0
    assert labels["E"]["customer_type"] == "Repeat Customer"


def test_anchors_and_outcomes(run):
    feats = {r["customer_unique_id"]: r for r in run.features.collect()}
    assert set(feats) == {"A", "B", "C", "I"}
    assert feats["A"]["anchor_date"] == D(2018, 1, 1) and feats["A"]["repurchased_60d"] == 1
    assert feats["A"]["days_to_next_order"] == 60
    assert feats["B"]["repurchased_60d"] == 0 and feats["B"]["days_to_next_order"] is None
    assert feats["C"]["anchor_date"] == D(2018, 2, 1) and feats["C"]["repurchased_60d"] == 0
    assert feats["I"]["anchor_date"] == D(2018, 11, 1) and feats["I"]["days_to_next_order"] == 10
    assert feats["C"]["avg_freight_bucket"] == "31-50"
    assert feats["A"]["avg_freight_bucket"] == "0-10"
    assert feats["B"]["avg_freight_bucket"] == "Free"
    assert feats["I"]["avg_freight_bucket"] == "100+"
    assert feats["I"]["expected_order_value_at_anchor"] == pytest.approx(2050.0)
    assert feats["A"]["expected_order_value_at_anchor"] == pytest.approx(700.0)
    assert all(r["p0_60d_final"] == 0.5 and r["used_fallback"] == 1 for r in feats.values())


def test_allocation_order_costs_and_running_cost(run):
    rows = run.allocation.orderBy("allocation_rank").collect()
    got = [
        (r["customer_unique_id"], r["offer_type"], r["offer_cost"], r["expected_value"], r["cumulative_cost"], r["is_selected"])
        for r in rows
    ]
    want = [
        ("C", "free_shipping", 30.5, 29.5, 30.5, True),
        ("I", "free_shipping", 110.0, 54.0, 140.5, True),
        ("A", "free_shipping", 10.0, 4.0, 150.5, True),
        ("B", "free_shipping", 0.0, 7.0, 150.5, True),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert g[2:5] == pytest.approx(w[2:5], abs=1e-6)
        assert g[5] == w[5]
    assert rows[3]["ev_per_cost"] is None


@pytest.mark.parametrize("budget, selected", [(100.0, {"C"}), (140.5, {"C", "I"}), (150.5, {"A", "B", "C", "I"})])
def test_budget_cut_is_a_prefix(run, budget, selected):
    alloc = al.allocation(run.best, budget)
    assert {r["customer_unique_id"] for r in alloc.where("is_selected").collect()} == selected


def test_landscape_ranks_by_value(run):
    order = [r["customer_unique_id"] for r in run.landscape.orderBy("decision_rank").collect()]
    assert order == ["I", "C", "B", "A"]


def test_null_order_freight_is_top_band(spark, edge):
    bands = {r["order_freight"]: r["freight_bucket"] for r in jobs.order_freight_buckets(spark, edge).collect()}
    assert bands[None] == "100+"


@pytest.mark.parametrize("hot_divisor", [1, 8, 1000])
def test_label_attachment_is_the_same_for_any_hot_split(spark, run, hot_divisor):
    from retainwise.operators import history as hi

    itemised = run.orders_person.join(run.totals, "order_id")
    got = hi.attach_labels(itemised, run.labels, hot_divisor=hot_divisor)
    want = itemised.join(run.labels.select("customer_unique_id", "churn_flag", "customer_type"), "customer_unique_id")
    cols = ["order_id", "customer_unique_id", "churn_flag", "customer_type"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
