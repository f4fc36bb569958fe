"""Each sanity check passes on a correct decision and fails on input corrupted to break it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tables import EDGE_LINES, EDGE_ORDERS, write_tables

from retainwise.config import DEFAULT_PARAMS
from retainwise.operators import checks as ck
from retainwise.operators import offers as of
from retainwise.plans.decisions import DecisionRun


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("checks"))
    write_tables(folder, EDGE_ORDERS, EDGE_LINES)
    return DecisionRun(spark, folder, DEFAULT_PARAMS)


def _verdicts(df) -> dict[str, bool | None]:
    return {r["check_name"]: r["passed"] for r in df.collect()}


def test_all_checks_pass_on_a_correct_run(run):
    params = run.params
    grid = of.lift_assumptions(run.features, params)
    costs = of.offer_costs_view(run.options)
    for verdicts in (
        _verdicts(ck.lift_grid_checks(grid)),
        _verdicts(ck.probability_checks(of.offer_probabilities(run.options), costs, params.max_lift, params.tolerance)),
        _verdicts(ck.ev_checks(run.ev, costs, params.tolerance)),
        _verdicts(ck.allocation_checks(run.allocation, params.budget)),
    ):
        assert all(v is not False for v in verdicts.values()), verdicts


def test_allocation_checks_fail_on_corruption(run):
    # The corrupted tables in these tests are made up for the test from a correct run.
    alloc = run.allocation
    doubled = alloc.unionByName(alloc.limit(1))
    assert _verdicts(ck.allocation_checks(doubled, run.params.budget))["repeated_anchors"] is False
    # A budget below the selected spend: the stored selection no longer respects it.
    assert _verdicts(ck.allocation_checks(alloc, 50.0))["total_selected_cost"] is False
    negative = alloc.withColumn("expected_value", F.when(F.col("allocation_rank") == 1, -1.0).otherwise(F.col("expected_value")))
    assert _verdicts(ck.allocation_checks(negative, run.params.budget))["bad_selected"] is False
    shuffled = alloc.withColumn(
        "cumulative_cost", F.when(F.col("allocation_rank") == 2, F.lit(0.0)).otherwise(F.col("cumulative_cost"))
    )
    assert _verdicts(ck.allocation_checks(shuffled, run.params.budget))["decreasing_cost"] is False


def test_probability_checks_fail_on_corruption(run):
    probs = of.offer_probabilities(run.options)
    costs = of.offer_costs_view(run.options)
    broken = probs.withColumn("p1_60d", F.when(F.col("offer_type") == "free_shipping", 1.5).otherwise(F.col("p1_60d")))
    verdicts = _verdicts(ck.probability_checks(broken, costs, run.params.max_lift, run.params.tolerance))
    assert verdicts["max_p1"] is False
    nulls = probs.withColumn("p0_60d_final", F.lit(None).cast("double"))
    assert _verdicts(ck.probability_checks(nulls, costs, run.params.max_lift, run.params.tolerance))["null_p0"] is False
    short = probs.where(F.col("offer_type") != "no_offer")
    assert _verdicts(ck.probability_checks(short, costs, run.params.max_lift, run.params.tolerance))["p1_rows"] is False


def test_ev_checks_fail_on_corruption(run):
    costs = of.offer_costs_view(run.options)
    ev = run.ev.withColumn(
        "expected_value", F.when(F.col("offer_type") == "no_offer", 3.0).otherwise(F.col("expected_value"))
    )
    assert _verdicts(ck.ev_checks(ev, costs, run.params.tolerance))["no_offer_bad_rows"] is False
    # Null counts are informational: they carry no verdict but must register the nulls.
    nulls = run.ev.withColumn("offer_cost", F.lit(None).cast("double"))
    values = {r["check_name"]: r["value"] for r in ck.ev_checks(nulls, costs, run.params.tolerance).collect()}
    assert values["null_cost"] == run.ev.count()
    fewer = run.ev.where(F.col("offer_type") != "discount_5_percent")
    assert _verdicts(ck.ev_checks(fewer, costs, run.params.tolerance))["ev_rows"] is False


def test_lift_grid_checks_fail_on_corruption(run):
    grid = of.lift_assumptions(run.features, run.params)
    doubled = grid.unionByName(grid.where(F.col("offer_type") == "free_shipping").limit(1))
    verdicts = _verdicts(ck.lift_grid_checks(doubled))
    assert verdicts["repeated_pairs"] is False and verdicts["bad_shipping_bands"] is False
