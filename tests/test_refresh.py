"""Refreshed decisions equal those of a full run, and only changed customers are reworked."""

from __future__ import annotations

from dataclasses import replace

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS
from retainwise.plans.decisions import DecisionRun
from retainwise.plans.refresh import decision_changes, refresh
from retainwise.sources.raw import load_inputs

PERSON = "customer_unique_id"


def other_load(inputs):
    """Made-up earlier tables: orders missing, delivered on another day or not yet, lines with another price or gone."""
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(40))
    orders = inputs.orders.where(part("order_id") != 0)
    orders = orders.withColumn("order_status", F.when(part("order_id") == 1, "shipped").otherwise(F.col("order_status")))
    day = F.col("order_delivered_customer_date")
    orders = orders.withColumn("order_delivered_customer_date", F.when(part("order_id") == 2, day - F.expr("interval 9 days")).otherwise(day))
    lines = inputs.lines.where(part("order_id") != 3)
    price = F.when(part("order_id") == 4, F.col("price") * 2).otherwise(F.col("price")).cast("decimal(12,2)")
    return replace(inputs, orders=orders, lines=lines.withColumn("price", price))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refreshed_decisions_equal_a_full_run(spark, data_dir, name):
    params = DEFAULT_PARAMS.with_(budget=2000.0)
    now = load_inputs(spark, f"{data_dir}/{name}")
    before = other_load(now)
    stores = {}
    for label, first, second in (("forward", before, now), ("back", now, before)):
        earlier = refresh(spark, first, params=params)
        stores[label] = earlier, refresh(spark, second, earlier, params)
        full = DecisionRun(spark, "unused", params, inputs=second).allocation
        got = stores[label][1].read("decisions").select(*full.columns)
        assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in full.collect()]) is None
        old, new = ({r[PERSON]: (r["anchor_date"], r["offer_type"]) for r in s.read("decisions").where("is_selected").collect()} for s in stores[label])
        want = {p: (kind, *old.get(p, (None, None)), *new.get(p, (None, None))) for p in old | new if old.get(p) != new.get(p)
                for kind in ["new" if p not in old else "withdrawn" if p not in new else "changed"]}
        assert {r[0]: tuple(r)[1:] for r in decision_changes(*stores[label]).collect()} == want
    assert decision_changes(stores["forward"][1], stores["back"][0]).count() == 0
