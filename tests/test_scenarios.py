"""Lift sensitivity: the per-scale allocation against a brute force, and scale 1.0 against the run."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retainwise.functions.expressions import from_micro, to_micro
from retainwise.operators import scenarios as sc
from retainwise.plans.decisions import shared_run

D = dt.date(2018, 1, 1)

# Option rows made up for the test: (person, offer, cost, lift, p0, value), with clamped
# probabilities, a free offer, equal values and a no-offer row.
OPTIONS = [
    ("a", "no_offer", 0.0, 0.0, 0.5, 100.0),
    ("a", "discount_5_percent", 5.0, 0.03, 0.5, 100.0),
    ("a", "free_shipping", 2.0, 0.04, 0.5, 100.0),
    ("b", "discount_5_percent", 1.0, 0.03, 0.99, 400.0),
    ("b", "free_shipping", 0.0, 0.01, 0.99, 400.0),
    ("c", "discount_10_percent", 3.0, 0.05, 0.2, 80.0),
    ("d", "discount_10_percent", 3.0, 0.05, 0.2, 80.0),
    ("e", "discount_5_percent", 10.0, 0.03, None, 50.0),
    ("f", "free_shipping", 4.0, 0.08, 0.0, 90.0),
]


def brute_force(scales, budget):
    out = []
    for s in sorted(scales):
        best = {}
        for person, offer, cost, lift, p0, v in OPTIONS:
            if offer == "no_offer" or p0 is None:
                continue
            raw = p0 + lift * s
            delta = lift * s if 0 <= raw <= 1 else min(1.0, max(0.0, raw)) - p0
            ev = delta * v - cost
            if ev <= 0:
                continue
            cand = (-ev, cost, offer)
            if person not in best or cand < best[person][0]:
                best[person] = (cand, ev, cost)
        rows = [(person, ev, cost, None if cost == 0 else ev / cost) for person, (_, ev, cost) in best.items()]
        rows.sort(key=lambda r: (r[3] is None, -(r[3] or 0), -r[1], r[0]))
        spent, n, total_cost, total_ev, stopped = 0, 0, 0, 0, False
        for _, ev, cost, _ in rows:
            spent += math.floor(cost * 1e6 + 0.5)
            if stopped or spent > budget * 1e6:
                stopped = True
                continue
            n += 1
            total_cost += math.floor(cost * 1e6 + 0.5)
            total_ev += math.floor(ev * 1e6 + 0.5)
        roi = None if total_cost == 0 else (total_ev / 1e6) / (total_cost / 1e6)
        out.append((s, len(rows), n, total_cost / 1e6, total_ev / 1e6, roi))
    return out


@pytest.fixture(scope="module")
def options(spark):
    return spark.createDataFrame(
        [(p, D, o, c, lift, p0, v) for p, o, c, lift, p0, v in OPTIONS],
        "customer_unique_id string, anchor_date date, offer_type string, offer_cost double, "
        "assumed_lift double, p0_60d_final double, expected_order_value_safe double",
    )


@pytest.mark.parametrize("budget", [0.0, 2.5, 6.0, 1000.0])
def test_matches_brute_force(options, budget):
    scales = (0.5, 1.0, 2.0, 10.0)
    got = [tuple(r) for r in sc.lift_sensitivity(options, budget, scales).orderBy("lift_scale").collect()]
    want = brute_force(scales, budget)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert g[3] == pytest.approx(w[3]) and g[4] == pytest.approx(w[4])
        assert (g[5] is None) == (w[5] is None) and (g[5] is None or g[5] == pytest.approx(w[5]))


def test_negative_scale_is_rejected(options):
    with pytest.raises(ValueError):
        sc.lift_sensitivity(options, 10.0, (-1.0, 1.0))


def test_scale_one_is_the_standard_allocation(spark, data_dir):
    run = shared_run(spark, f"{data_dir}/sf0.01")
    row = sc.lift_sensitivity(run.options, run.params.budget, (1.0,)).collect()[0]
    alloc = run.allocation
    # Money is summed in whole millionths per row.
    sel = alloc.where("is_selected").agg(
        F.count(F.lit(1)).alias("n"),
        from_micro(F.sum(to_micro(F.col("offer_cost")))).alias("cost"),
        from_micro(F.sum(to_micro(F.col("expected_value")))).alias("ev"),
    ).collect()[0]
    assert row["n_candidates"] == alloc.count()
    assert row["n_selected"] == sel["n"]
    assert row["total_cost"] == sel["cost"]
    assert row["total_net_ev"] == sel["ev"]
