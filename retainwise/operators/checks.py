"""Sanity checks over the decision stages, as (check_name, value, passed) rows.

Each check computes its measure with one aggregate over the stage and states
its expectation as `passed`; `passed` is NULL where a measure is only
informational. Global measures come from a single aggregate row unpivoted
with `inline`; per-offer measures come from a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainwise.config import FREE_SHIPPING, NO_OFFER
from retainwise.operators.features import KEY

CHECK_SCHEMA = "check_name string, value double, passed boolean"


def _row(name: str | Column, value: Column, passed: Column | None = None) -> Column:
    label = F.lit(name) if isinstance(name, str) else name
    return F.struct(
        label.alias("check_name"),
        value.cast("double").alias("value"),
        (passed if passed is not None else F.lit(None)).cast("boolean").alias("passed"),
    )


def _rows(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*rows)))


def _passed_if(value: Column, condition: Column) -> Column:
    """NULL when the measure is NULL, else the condition."""
    return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(condition)


def lift_grid_checks(grid: DataFrame) -> DataFrame:
    totals = grid.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("avg_freight_bucket").alias("bands"),
        F.count_distinct("offer_type").alias("offers"),
    )
    repeated = grid.groupBy("avg_freight_bucket", "offer_type").count().where(F.col("count") > 1)
    per_band_shipping = grid.groupBy("avg_freight_bucket").agg(
        F.count_if(F.col("offer_type") == FREE_SHIPPING).alias("n_ship")
    )
    head = _rows(
        totals.select(
            "*",
            repeated.agg(F.count(F.lit(1))).scalar().alias("rep"),
            per_band_shipping.where(F.col("n_ship") != 1).agg(F.count(F.lit(1))).scalar().alias("bad"),
        ),
        [
            _row("lift_rows", F.col("n"), F.col("n") == F.col("bands") * F.col("offers")),
            _row("repeated_pairs", F.col("rep"), F.col("rep") == 0),
            _row("bad_shipping_bands", F.col("bad"), F.col("bad") == 0),
        ],
    )
    per_offer = grid.groupBy("offer_type").agg(
        F.min("assumed_lift").alias("lo"), F.max("assumed_lift").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    offers = _rows(
        per_offer,
        [
            _row(F.concat(F.lit("min_lift:"), F.col("offer_type")), F.col("lo")),
            _row(F.concat(F.lit("max_lift:"), F.col("offer_type")), F.col("hi")),
            _row(F.concat(F.lit("n_rows:"), F.col("offer_type")), F.col("n")),
        ],
    )
    return head.unionByName(offers)


def probability_checks(probs: DataFrame, costs: DataFrame, max_lift: float, tolerance: float) -> DataFrame:
    m = probs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("p0_60d_final").isNull()).alias("null_p0"),
        F.count_if(F.col("assumed_lift").isNull()).alias("null_lift"),
        F.count_if(F.col("p1_60d").isNull()).alias("null_p1"),
        F.min("p1_60d").alias("min_p1"),
        F.max("p1_60d").alias("max_p1"),
        F.min("delta_p").alias("min_delta"),
        F.max("delta_p").alias("max_delta"),
        F.count_if((F.col("offer_type") == NO_OFFER) & (F.abs(F.col("delta_p")) > tolerance)).alias("bad"),
    ).select("*", costs.agg(F.count(F.lit(1))).scalar().alias("cost_rows"))
    c = F.col
    return _rows(
        m,
        [
            _row("p1_rows", c("rows"), c("rows") == c("cost_rows")),
            _row("null_p0", c("null_p0"), c("null_p0") == 0),
            _row("null_lift", c("null_lift"), c("null_lift") == 0),
            _row("null_p1", c("null_p1"), c("null_p1") == 0),
            _row("min_p1", c("min_p1"), _passed_if(c("min_p1"), c("min_p1") >= 0)),
            _row("max_p1", c("max_p1"), _passed_if(c("max_p1"), c("max_p1") <= 1)),
            _row("min_delta", c("min_delta"), _passed_if(c("min_delta"), c("min_delta") >= 0)),
            _row("max_delta", c("max_delta"), _passed_if(c("max_delta"), c("max_delta") <= max_lift)),
            _row("no_offer_bad_delta", c("bad"), c("bad") == 0),
        ],
    )


def ev_checks(ev: DataFrame, costs: DataFrame, tolerance: float) -> DataFrame:
    no_offer = F.col("offer_type") == NO_OFFER

    def off(name: str) -> Column:
        return F.abs(F.col(name)) > tolerance

    m = ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("expected_order_value_safe").isNull()).alias("null_eov"),
        F.count_if(F.col("offer_cost").isNull()).alias("null_cost"),
        F.count_if(F.col("delta_p").isNull()).alias("null_delta"),
        F.count_if(F.col("expected_value").isNull()).alias("null_ev"),
        F.count_if(no_offer & (off("expected_value") | off("offer_cost") | off("delta_p"))).alias("bad"),
        F.count_distinct("p0_60d_final").alias("n_p0"),
        F.min("p0_60d_final").alias("min_p0"),
        F.max("p0_60d_final").alias("max_p0"),
    ).select("*", costs.agg(F.count(F.lit(1))).scalar().alias("cost_rows"))
    c = F.col
    head = _rows(
        m,
        [
            _row("ev_rows", c("rows"), c("rows") == c("cost_rows")),
            _row("null_eov", c("null_eov")),
            _row("null_cost", c("null_cost")),
            _row("null_delta", c("null_delta")),
            _row("null_ev", c("null_ev")),
            _row("no_offer_bad_rows", c("bad"), c("bad") == 0),
            _row("n_rows", c("rows")),
            _row("n_distinct_p0", c("n_p0")),
            _row("min_p0", c("min_p0")),
            _row("max_p0", c("max_p0")),
        ],
    )
    per_offer = ev.groupBy("offer_type").agg(
        F.min("expected_value").alias("lo"),
        F.avg("expected_value").alias("mean"),
        F.max("expected_value").alias("hi"),
        F.avg(F.when(F.col("expected_value") > 0, 1.0).otherwise(0.0)).alias("pos"),
    )
    is_none = F.col("offer_type") == NO_OFFER

    def flat(v: str) -> Column:
        return F.when(is_none, F.col(v) == 0)

    def name(prefix: str) -> Column:
        return F.concat(F.lit(prefix), F.col("offer_type"))

    offers = _rows(
        per_offer,
        [
            _row(name("min_ev:"), F.col("lo"), flat("lo")),
            _row(name("avg_ev:"), F.col("mean"), flat("mean")),
            _row(name("max_ev:"), F.col("hi"), flat("hi")),
            _row(name("pct_positive:"), F.col("pos")),
        ],
    )
    return head.unionByName(offers)


def allocation_checks(alloc: DataFrame, budget: float) -> DataFrame:
    """Invariants of the allocation, read in allocation order (by allocation_rank)."""
    sel = F.col("is_selected")
    b = F.lit(float(budget))
    repeated = alloc.groupBy(*KEY).count().where(F.col("count") > 1)
    prev = alloc.select(
        (F.col("allocation_rank") + 1).alias("allocation_rank"), F.col("cumulative_cost").alias("_prev_cum")
    )
    decreasing = alloc.join(prev, "allocation_rank").where(F.col("cumulative_cost") < F.col("_prev_cum"))
    m = alloc.agg(
        F.max(F.when(sel, F.col("cumulative_cost"))).alias("max_sel"),
        F.sum(F.when(sel, F.col("offer_cost"))).alias("total_sel"),
        F.count_if(sel & (F.col("expected_value") <= 0)).alias("bad_sel"),
        F.count_if(F.col("expected_value").isNull()).alias("null_ev"),
        F.count_if(F.col("cumulative_cost").isNull()).alias("null_cum"),
        F.count_if(F.col("ev_per_cost").isNull() & (F.col("offer_cost") != 0)).alias("null_eff"),
        F.max(F.when(sel, F.struct("allocation_rank", "cumulative_cost"))).alias("last_sel"),
        F.min(F.when(~sel, F.struct("allocation_rank", "cumulative_cost"))).alias("first_unsel"),
    ).select(
        "*",
        repeated.agg(F.count(F.lit(1))).scalar().alias("rep"),
        decreasing.agg(F.count(F.lit(1))).scalar().alias("dec"),
    )
    c = F.col
    last, first = c("last_sel.cumulative_cost"), c("first_unsel.cumulative_cost")
    boundary = (last.isNull() | (last <= b)) & (first.isNull() | (b < first))
    return _rows(
        m,
        [
            _row("repeated_anchors", c("rep"), c("rep") == 0),
            _row("max_selected_cost", c("max_sel"), c("max_sel").isNull() | (c("max_sel") <= b)),
            _row("total_selected_cost", c("total_sel"), c("total_sel").isNull() | (c("total_sel") <= b)),
            _row("bad_selected", c("bad_sel"), c("bad_sel") == 0),
            _row("null_ev", c("null_ev"), c("null_ev") == 0),
            _row("null_cum", c("null_cum"), c("null_cum") == 0),
            _row("null_eff", c("null_eff"), c("null_eff") == 0),
            _row("decreasing_cost", c("dec"), c("dec") == 0),
            _row("last_selected_cost", last),
            _row("first_unselected_cost", first),
            _row("budget_boundary", b, boundary),
        ],
    )
