"""Test groups of a campaign: their sizes, and that the seed and the customers alone decide them."""

from __future__ import annotations

from collections import Counter

import pytest

from retainwise.operators import campaign
from retainwise.operators.ranking import ROWS_PER_RANGE_CONF
from retainwise.plans import policies


def groups(spark, rows, share, seed):
    chosen = spark.createDataFrame(rows, "customer_unique_id string, offer_type string, avg_freight_bucket string")
    return {r["customer_unique_id"]: r["test_group"] for r in campaign.holdout(chosen, share, seed).collect()}


@pytest.mark.parametrize("per_range", ["1000000", "70"])
def test_each_group_has_its_share(spark, per_range):
    sizes = {("a", "low"): 400, ("a", "high"): 7, ("b", "low"): 1, ("b", "high"): 33}
    rows = [(f"{offer}{band}{i:03}", offer, band) for (offer, band), n in sizes.items() for i in range(n)]
    spark.conf.set(ROWS_PER_RANGE_CONF, per_range)
    try:
        for share in (0, 0.2, 0.5, 1):
            got = groups(spark, rows, share, 1)
            assert set(got) == {r[0] for r in rows}
            control = Counter((o, b) for person, o, b in rows if got[person] == "control")
            assert all(abs(control[g] - share * n) < 1 for g, n in sizes.items())
        got = groups(spark, rows, 0.2, 1)
        assert got == groups(spark, rows[::-1], 0.2, 1) != groups(spark, rows, 0.2, 2)
    finally:
        spark.conf.unset(ROWS_PER_RANGE_CONF)


def test_every_customer_is_as_likely(spark):
    rows = [(f"p{i}", "a", "low") for i in range(6)]
    draws = [groups(spark, rows, 0.25, seed) for seed in range(80)]
    times = Counter(person for got in draws for person, group in got.items() if group == "control")
    # 20 of 80 draws are expected, with a standard deviation of 3.9.
    assert all(5 <= times[person] <= 36 for person, _, _ in rows)


def test_groups_of_the_customers_chosen_today(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    chosen = {(r["customer_unique_id"], r["offer_type"]) for r in policies.current_decisions(spark, source).where("is_selected").collect()}
    rows = policies.campaign_holdout(spark, source).collect()
    assert {(r["customer_unique_id"], r["offer_type"]) for r in rows} == chosen and len(rows) == len(chosen)
    assert all(r["assumed_lift"] > 0 for r in rows) and {r["test_group"] for r in rows} == {"control", "offer"}
