"""Ranges of months from stored summaries, against exact counts and ranks."""

from __future__ import annotations

import datetime as dt
from retainwise.plans import jobs
from retainwise.plans.decisions import shared_run


def within_bounds(rows, orders):
    """Every pair of months has a row, whose figures are within the stated errors of the exact ones."""
    orders = orders.assign(month=[d.replace(day=1) for d in orders.order_date])
    months = sorted(set(orders.month))
    assert sorted((r["first_month"], r["last_month"]) for r in rows) == [(a, b) for a in months for b in months if a <= b]
    for r in rows:
        mine = orders[(orders.month >= r["first_month"]) & (orders.month <= r["last_month"])]
        people, values, n = mine.customer_unique_id.nunique(), mine.value_dec.astype(float), len(mine)
        assert r["n_orders"] == n and abs(r["n_customers"] - people) <= 0.05 * people
        first, last = (values < r["median_order_value"]).sum() + 1, (values <= r["median_order_value"]).sum()
        assert first <= last and first - (n + 1) / 2 <= max(0.5, 0.02 * n) and (n + 1) / 2 - last <= max(0.5, 0.02 * n)


def test_ranges_are_within_the_stated_errors(spark, data_dir):
    for name in ("sf0.01", "odd"):
        source = f"{data_dir}/{name}"
        orders = shared_run(spark, source).spine.where("order_date is not null").toPandas()
        within_bounds(jobs.buyers_by_period(spark, source).collect(), orders)
