"""Budget allocation: best offer per anchor, ranking, running cost and the budget cut.

The allocation is a prefix of one global order, not a knapsack: rows are
taken while the running cost stays within the budget, and after the first
row over budget no later row is taken. The global order and its running sums
come from the range-split helper, so no window runs over all rows in one task.
Costs and values enter running totals as whole millionths (long), so totals
and the cut are exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainwise.config import NO_OFFER, DecisionParams
from retainwise.functions.expressions import MICRO, from_micro, to_micro
from retainwise.operators.features import KEY
from retainwise.operators.history import PERSON
from retainwise.operators.ranking import asc, desc, running_totals

ALLOCATION_ORDER = (desc("ev_per_cost"), desc("expected_value"), asc(PERSON), asc("anchor_date"))
LANDSCAPE_ORDER = (desc("net_ev"), asc("offer_cost"), asc(PERSON), asc("anchor_date"))


def _best_per_anchor(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Highest expected value per anchor, then lower cost, then offer type.

    A row-number filter at 1; Spark applies it per task before the shuffle,
    so at most one row per anchor and task is exchanged.
    """
    w = Window.partitionBy(*by, *KEY).orderBy(
        F.col("expected_value").desc_nulls_last(), F.col("offer_cost").asc(), F.col("offer_type").asc()
    )
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)


def best_offers(ev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per anchor, and per value of `by`, the best real offer with strictly positive expected value."""
    candidates = ev.where((F.col("expected_value") > 0) & (F.col("offer_type") != NO_OFFER))
    return _best_per_anchor(candidates, by).select(
        *by,
        *KEY,
        "offer_type",
        "expected_value",
        "offer_cost",
        F.try_divide(F.col("expected_value"), F.col("offer_cost")).alias("ev_per_cost"),
    )


def allocation(best: DataFrame, budget: float, n_rows: int | None = None) -> DataFrame:
    """Best offers in allocation order with running cost and value and the budget cut.

    Adds allocation_rank (1-based), cumulative_cost, cumulative_net_ev and
    is_selected. Free offers (NULL ratio) rank last.
    """
    ranked = running_totals(
        best,
        ALLOCATION_ORDER,
        {"_cum_cost": to_micro(F.col("offer_cost")), "_cum_ev": to_micro(F.col("expected_value"))},
        position="allocation_rank",
        n_rows=n_rows,
    )
    budget_micro = to_micro(F.lit(float(budget)))
    first_over = ranked.where(F.col("_cum_cost") > budget_micro).agg(F.min("allocation_rank")).scalar()
    selected = (F.col("_cum_cost") <= budget_micro) & (
        first_over.isNull() | (F.col("allocation_rank") < first_over)
    )
    return ranked.select(
        *KEY,
        "offer_type",
        "expected_value",
        "ev_per_cost",
        "offer_cost",
        from_micro(F.col("_cum_cost")).alias("cumulative_cost"),
        from_micro(F.col("_cum_ev")).alias("cumulative_net_ev"),
        selected.alias("is_selected"),
        "allocation_rank",
    )


ALLOCATE_COLUMNS = (*KEY, "offer_type", "expected_value", "ev_per_cost", "offer_cost", "cumulative_cost", "is_selected")
DECISION_COLUMNS = (*KEY, "offer_type", "expected_value", "offer_cost", "ev_per_cost", "cumulative_cost", "is_selected")


def allocate_budget(alloc: DataFrame) -> DataFrame:
    return alloc.select(*ALLOCATE_COLUMNS)


def budget_decisions(alloc: DataFrame) -> DataFrame:
    return alloc.select(*DECISION_COLUMNS)


def budget_curve(alloc: DataFrame, keep_rank: bool = False) -> DataFrame:
    """Allocation rows with the running net value in allocation order."""
    rank = ["allocation_rank"] if keep_rank else []
    return alloc.select(
        *KEY,
        "offer_type",
        "offer_cost",
        F.col("expected_value").alias("net_ev"),
        "ev_per_cost",
        "cumulative_cost",
        "cumulative_net_ev",
        "is_selected",
        *rank,
    )


def curve_display_order() -> list[Column]:
    """The curve's display order: ratio descending with NULL ratios first, then value."""
    return [F.col("ev_per_cost").desc_nulls_first(), F.col("net_ev").desc_nulls_last()]


def budget_landscape(ev: DataFrame, budget: float, n_rows: int | None = None) -> DataFrame:
    """Every anchor's best real offer, even at negative value, ranked by value.

    A second policy view: rank by expected value (then lower cost) with
    running cost and value; a row counts as selected while the running cost is
    within the budget and its own value is positive.
    """
    best = _best_per_anchor(ev.where(F.col("offer_type") != NO_OFFER)).select(
        *KEY,
        "offer_type",
        "offer_cost",
        F.col("expected_value").alias("net_ev"),
        "p0_60d_final",
        "p1_60d",
        "delta_p",
        "expected_order_value_safe",
        F.col("rn").cast("int").alias("rn"),
    )
    ranked = running_totals(
        best,
        LANDSCAPE_ORDER,
        {"_cum_cost": to_micro(F.col("offer_cost")), "_cum_ev": to_micro(F.col("net_ev"))},
        position="decision_rank",
        n_rows=n_rows,
    )
    budget_micro = to_micro(F.lit(float(budget)))
    return ranked.select(
        *KEY,
        "offer_type",
        "offer_cost",
        "net_ev",
        "p0_60d_final",
        "p1_60d",
        "delta_p",
        "expected_order_value_safe",
        "rn",
        "decision_rank",
        from_micro(F.col("_cum_cost")).alias("cumulative_cost"),
        from_micro(F.col("_cum_ev")).alias("cumulative_net_ev"),
        F.lit(float(budget)).alias("total_budget"),
        ((F.col("_cum_cost") <= budget_micro) & (F.col("net_ev") > 0)).alias("is_selected"),
    )


DEFAULT_SWEEP_BUDGETS = (1000.0, 2500.0, 5000.0, 10000.0, 20000.0, 50000.0)


def budget_sweep(alloc: DataFrame, budgets: Sequence[float] = DEFAULT_SWEEP_BUDGETS) -> DataFrame:
    """Selected count, spend, net value and return of the prefix allocation at each budget.

    One ranked allocation answers every budget, without re-ranking or
    copying rows per budget. Budget i selects the ranks before the first rank
    whose running cost exceeds it. Those first ranks, one per budget, come
    from one aggregate as a K-entry array. Each row then gets the smallest
    budget that selects it, and the per-budget totals are running sums over
    the K budgets. Money is summed in whole millionths, so totals are exact.
    """
    levels = sorted({float(b) for b in budgets})
    if not levels or levels[0] < 0:
        raise ValueError("budgets must be a non-empty list of non-negative amounts")
    k = len(levels)
    limits = [int(b * MICRO + 0.5) for b in levels]
    cum = to_micro(F.col("cumulative_cost"))
    rank = F.col("allocation_rank")
    # Number of budgets this row's running cost exceeds.
    exceeded = sum((cum > F.lit(m)).cast("int") for m in limits)
    first_over = (
        alloc.select(exceeded.alias("_e"), rank.alias("_r"))
        .agg(F.array(*[F.min(F.when(F.col("_e") > i, F.col("_r"))) for i in range(k)]).alias("_fo"))
        .scalar()
    )
    # Smallest budget index whose first over-budget rank lies after this row.
    level = None
    for i in range(k):
        fo = F.element_at(first_over, i + 1)
        selects = fo.isNull() | (fo > rank)
        level = F.when(selects, F.lit(i)) if level is None else level.when(selects, F.lit(i))
    per_level = (
        alloc.select(
            level.alias("level"),
            to_micro(F.col("offer_cost")).alias("_cost"),
            to_micro(F.col("expected_value")).alias("_ev"),
        )
        .where(F.col("level").isNotNull())
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_cost").alias("_cost"), F.sum("_ev").alias("_ev"))
    )
    grid = per_level.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("level"), F.lit(b).alias("budget")) for i, b in enumerate(levels)]))
    )
    # Both sides have at most K rows; the running sums run over the K budgets.
    upto = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = grid.join(F.broadcast(per_level), "level", "left")
    n = F.coalesce(F.sum("_n").over(upto), F.lit(0)).cast("long")
    cost = F.coalesce(F.sum("_cost").over(upto), F.lit(0))
    value = F.coalesce(F.sum("_ev").over(upto), F.lit(0))
    return joined.select(
        "budget",
        n.alias("n_selected"),
        from_micro(cost).alias("total_cost"),
        from_micro(value).alias("total_net_ev"),
        F.try_divide(from_micro(value), from_micro(cost)).alias("roi"),
    )


def selection_overlap(first: DataFrame, second: DataFrame, names: tuple[str, str] = ("first", "second")) -> DataFrame:
    """How two allocations differ: anchors selected by both, by only one, with spend and value.

    Each input is an allocation (anchor key, offer_cost, expected_value,
    is_selected). The selected anchors of both meet in one full outer join on
    the anchor key. One row per group (both, <first>_only, <second>_only)
    gives the anchor count and, for each allocation, the cost and net value
    it spends on those anchors (NULL where that allocation selects none of
    them). Money is summed in whole millionths.
    """
    a_name, b_name = names

    def chosen(alloc: DataFrame, tag: str) -> DataFrame:
        return alloc.where(F.col("is_selected")).select(
            *KEY,
            F.lit(1).alias(f"_in_{tag}"),
            to_micro(F.col("offer_cost")).alias(f"_cost_{tag}"),
            to_micro(F.col("expected_value")).alias(f"_ev_{tag}"),
        )

    joined = chosen(first, "a").join(chosen(second, "b"), list(KEY), "full_outer")
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    group = F.when(in_a & in_b, F.lit("both")).when(in_a, F.lit(f"{a_name}_only")).otherwise(F.lit(f"{b_name}_only"))
    per_group = joined.groupBy(group.alias("selection")).agg(
        F.count(F.lit(1)).alias("n_anchors"),
        F.sum("_cost_a").alias("_ca"),
        F.sum("_ev_a").alias("_ea"),
        F.sum("_cost_b").alias("_cb"),
        F.sum("_ev_b").alias("_eb"),
    )
    grid = first.sparkSession.range(1).select(
        F.explode(F.array(F.lit("both"), F.lit(f"{a_name}_only"), F.lit(f"{b_name}_only"))).alias("selection")
    )
    # Both sides have at most three rows.
    return grid.join(F.broadcast(per_group), "selection", "left").select(
        "selection",
        F.coalesce(F.col("n_anchors"), F.lit(0)).cast("long").alias("n_anchors"),
        from_micro(F.col("_ca")).alias(f"{a_name}_cost"),
        from_micro(F.col("_ea")).alias(f"{a_name}_net_ev"),
        from_micro(F.col("_cb")).alias(f"{b_name}_cost"),
        from_micro(F.col("_eb")).alias(f"{b_name}_net_ev"),
    )
