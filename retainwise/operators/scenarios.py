"""Scenario testing: how the budget decision moves when the assumed lifts are wrong.

The offer lifts are assumptions, not measurements. `lift_sensitivity` re-prices
every real offer with each assumed lift multiplied by a scale (half as
effective, twice as effective, ...), picks each anchor's best positive offer
per scale, and runs the prefix allocation per scale, reporting how many
anchors qualify, how many the budget takes, and the spend, net value and
return of the selection. Scale 1.0 reproduces the standard allocation.

All scales run in one pass: each option row carries the scales as an array
literal and is exploded once, so the features are scanned once. The best
offer per (scale, anchor) is a row-number filter at 1 (a per-task limit
before the shuffle), and the allocation order per scale comes from the
range-split running totals partitioned by scale, so no scale is ranked in a
single task. The cut per scale comes from a grouped minimum with one row per
scale, which is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainwise.config import NO_OFFER
from retainwise.functions.expressions import clamp01, from_micro, to_micro
from retainwise.operators.allocation import ALLOCATION_ORDER
from retainwise.operators.features import KEY
from retainwise.operators.ranking import running_totals

DEFAULT_LIFT_SCALES = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0)
SCALE = "lift_scale"


def scaled_expected_value(options: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Every real option once per scale, with its expected value under the scaled lift.

    The same arithmetic as the standard offer stage: p1 = clamp(p0 + lift),
    delta = lift unless the clamp bites, value = delta * V - cost.
    """
    lift = F.col("assumed_lift") * F.col(SCALE)
    p0 = F.col("p0_60d_final")
    raw = p0 + lift
    delta = F.when((raw >= 0) & (raw <= 1), lift).otherwise(clamp01(raw) - p0)
    ev = delta * F.col("expected_order_value_safe") - F.col("offer_cost")
    exploded = options.where(F.col("offer_type") != NO_OFFER).select(
        *KEY,
        "offer_type",
        "offer_cost",
        "assumed_lift",
        "p0_60d_final",
        "expected_order_value_safe",
        F.explode(F.array(*[F.lit(float(s)) for s in scales])).alias(SCALE),
    )
    return exploded.select(SCALE, *KEY, "offer_type", "offer_cost", ev.alias("expected_value"))


def lift_sensitivity(
    options: DataFrame, budget: float, scales: Sequence[float] = DEFAULT_LIFT_SCALES, n_rows: int | None = None
) -> DataFrame:
    """Per lift scale: candidates, selected anchors, spend, net value and return under `budget`.

    `options` is the option table of a run (one row per anchor and offer,
    with cost, assumed lift, baseline probability and expected order value).
    `n_rows` bounds the candidate rows (for sizing the ranking ranges).
    """
    levels = sorted({float(s) for s in scales})
    if not levels or levels[0] < 0:
        raise ValueError("lift scales must be a non-empty list of non-negative numbers")
    priced = scaled_expected_value(options, levels).where(F.col("expected_value") > 0)
    w = Window.partitionBy(SCALE, *KEY).orderBy(
        F.col("expected_value").desc_nulls_last(), F.col("offer_cost").asc(), F.col("offer_type").asc()
    )
    best = (
        priced.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            SCALE,
            *KEY,
            "expected_value",
            "offer_cost",
            F.try_divide(F.col("expected_value"), F.col("offer_cost")).alias("ev_per_cost"),
        )
    )
    ranked = running_totals(
        best,
        ALLOCATION_ORDER,
        {"_cum_cost": to_micro(F.col("offer_cost"))},
        partition_by=(SCALE,),
        position="_rank",
        n_rows=None if n_rows is None else n_rows * len(levels),
    )
    budget_micro = to_micro(F.lit(float(budget)))
    over = ranked.groupBy(SCALE).agg(
        F.min(F.when(F.col("_cum_cost") > budget_micro, F.col("_rank"))).alias("_first_over")
    )
    # One row per scale.
    cut = ranked.join(F.broadcast(over), SCALE)
    selected = (F.col("_cum_cost") <= budget_micro) & (
        F.col("_first_over").isNull() | (F.col("_rank") < F.col("_first_over"))
    )
    per_scale = cut.groupBy(SCALE).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count(F.when(selected, 1)).alias("n_selected"),
        F.sum(F.when(selected, to_micro(F.col("offer_cost")))).alias("_cost"),
        F.sum(F.when(selected, to_micro(F.col("expected_value")))).alias("_ev"),
    )
    grid = options.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in levels])).alias(SCALE))
    cost = from_micro(F.coalesce(F.col("_cost"), F.lit(0)))
    value = from_micro(F.coalesce(F.col("_ev"), F.lit(0)))
    # Both sides have one row per scale.
    return grid.join(F.broadcast(per_scale), SCALE, "left").select(
        SCALE,
        F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long").alias("n_candidates"),
        F.coalesce(F.col("n_selected"), F.lit(0)).cast("long").alias("n_selected"),
        cost.alias("total_cost"),
        value.alias("total_net_ev"),
        F.try_divide(value, F.when(cost != 0, cost)).alias("roi"),
    )
