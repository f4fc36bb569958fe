"""Spending the budget on the best mix of offers, against all possible mixes."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from retainwise.operators import allocation as al
from retainwise.operators import knapsack
from retainwise.plans import jobs, policies

DAY = dt.date(2022, 1, 1)
SCHEMA = "customer_unique_id string, anchor_date date, offer_type string, offer_cost double, expected_value double"


def solve(spark, rows, budget):
    ev = spark.createDataFrame([(a, DAY, o, float(c), float(v)) for a, o, c, v in rows], SCHEMA)
    best = al.best_offers(ev)
    ranked = al.allocation(best, budget).where("is_selected")
    out = knapsack.optimal_allocation(ev, best, ranked, budget)
    assert out.columns == list(knapsack.CHOICE)
    chosen = [(r["customer_unique_id"], r["offer_type"], r["offer_cost"], r["expected_value"]) for r in out.collect()]
    return chosen, sum(r["expected_value"] for r in ranked.collect())


def check(rows, budget, chosen, ranked):
    """The promises of the allocation, and the greatest possible value by trying every mix."""
    real = [r for r in rows if r[1] != "no_offer" and r[3] > 0]
    anchors = sorted({r[0] for r in real})
    assert all(c in [(a, o, float(x), float(v)) for a, o, x, v in real] for c in chosen)
    assert len({c[0] for c in chosen}) == len(chosen)
    spent, value = sum(c[2] for c in chosen), sum(c[3] for c in chosen)
    assert spent <= budget + 1e-6
    mixes = itertools.product(*[[None, *(r for r in real if r[0] == a)] for a in anchors])
    greatest = max(sum(r[3] for r in mix if r) for mix in mixes if sum(r[2] for r in mix if r) <= budget + 1e-9)
    assert value >= greatest - max((r[3] for r in real if r[2] <= budget), default=0) - 1e-6
    assert value >= ranked - 1e-6
    left = budget - spent
    assert not [r for r in real if r[0] not in {c[0] for c in chosen} and r[2] < left - 1e-6]
    return value, greatest


@pytest.mark.parametrize("seed", range(4))
def test_every_mix_of_a_few_offers(spark, seed):
    rng = random.Random(seed)
    rows = [("z", "no_offer", 0, 0)]
    for a in "abcdef":
        for o in ("five", "ship", "ten")[: rng.randint(1, 3)]:
            rows.append((a, o, rng.choice([0, -1, 2, 5, 5, rng.randint(1, 40)]), rng.choice([-3, 4, 4, rng.randint(1, 30)])))
    chosen, ranked = solve(spark, rows, budget := rng.choice([0, 7, 25, 40]))
    check(rows, budget, chosen, ranked)


def test_one_dear_offer_does_not_stop_the_rest(spark):
    rows = [("a", "ship", 10, 100), ("b", "ship", 95, 900), ("c", "ship", 5, 20), ("d", "ship", 0, 1), ("e", "ten", 60, 70), ("e", "five", 30, 60)]
    chosen, ranked = solve(spark, rows, 100)
    value, greatest = check(rows, 100, chosen, ranked)
    assert value > ranked and ("d", "ship", 0.0, 1.0) in chosen


def test_equal_offers_share_the_budget(spark):
    rows = [(f"a{i}", o, c, v) for i in range(300) for o, c, v in (("five", 1, 2), ("ten", 2, 3))]
    chosen, _ = solve(spark, rows, 250.0)
    assert len(chosen) == 250 and {c[1] for c in chosen} == {"five"}
    chosen, _ = solve(spark, rows, 450.0)
    assert len(chosen) == 300 and sum(c[2] for c in chosen) == 450


def test_a_budget_for_all_gives_each_anchor_its_best_offer(spark):
    rows = [("a", "ship", 3, 5), ("a", "ten", 2, 5), ("a", "five", 2, 5), ("b", "ten", 9, 1), ("c", "ten", 1, -1)]
    assert sorted(solve(spark, rows, 11)[0]) == [("a", "five", 2.0, 5.0), ("b", "ten", 9.0, 1.0)]
    assert solve(spark, [("c", "ten", 1, -1)], 10)[0] == []


def test_marketplace_tables(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    rows = policies.optimal_allocation(spark, location).collect()
    ranked = jobs.allocate_budget(spark, location).where("is_selected").collect()
    assert sum(r["offer_cost"] for r in rows) <= 10_000
    assert sum(r["expected_value"] for r in rows) >= sum(r["expected_value"] for r in ranked)
