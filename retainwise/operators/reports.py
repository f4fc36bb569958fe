"""Report tables: decision exports, diagnostics, audits and chart data.

Every report is an aggregate or a projection of a decision stage. Top-k
audits read the allocation rank directly: selected rows are a prefix of the
allocation order, so "the first k selected" is a filter on the rank, not a
global sort.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS, UNKNOWN_BAND, DecisionParams
from retainwise.functions.expressions import micro_bin_start, p0_band, ratio, to_micro
from retainwise.operators.features import KEY
from retainwise.operators.history import PERSON
from retainwise.operators.ranking import asc, group_medians, running_totals

# ---- decision exports -------------------------------------------------------


def baseline_anchors(features: DataFrame) -> DataFrame:
    """Each anchor with its probability; features have one row per anchor."""
    return features.select(*KEY, "p0_60d_final")


def freight_baseline(baseline: DataFrame) -> DataFrame:
    return baseline.select("avg_freight_bucket", "n_customers", "used_fallback", "p0_60d_final")


def offer_economics(real: DataFrame) -> DataFrame:
    return real.select(
        *KEY,
        "offer_type",
        F.col("offer_cost").alias("expected_cost"),
        F.col("incremental_revenue").alias("expected_gain"),
        F.col("expected_value").alias("net_ev"),
        "p0_60d_final",
        "p1_60d",
        "delta_p",
        "expected_order_value_safe",
    )


def offer_mix_by_bucket(alloc: DataFrame, freight: DataFrame) -> DataFrame:
    """Selected offers per offer type and freight band."""
    selected = alloc.where(F.col("is_selected")).select(*KEY, "offer_type", "expected_value", "offer_cost")
    return (
        selected.join(freight.select(*KEY, "avg_freight_bucket"), list(KEY))
        .groupBy("offer_type", "avg_freight_bucket")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("expected_value").alias("total_net_ev"),
            F.sum("offer_cost").alias("total_cost"),
        )
    )


def _selected_totals(alloc: DataFrame) -> list[Column]:
    sel = F.col("is_selected")
    return [
        F.count_if(sel).alias("n"),
        F.sum(F.when(sel, F.col("expected_value"))).alias("ev"),
        F.sum(F.when(sel, F.col("offer_cost"))).alias("cost"),
    ]


def budget_summary(alloc: DataFrame) -> DataFrame:
    """One row: selected count, total value, total cost and value per unit cost."""
    return alloc.agg(*_selected_totals(alloc)).select(
        F.col("n").cast("long").alias("n_selected"),
        F.col("ev").alias("total_ev"),
        F.col("cost").alias("total_cost"),
        F.try_divide(F.col("ev"), F.col("cost")).alias("roi"),
    )


# ---- diagnostics ------------------------------------------------------------


def bucket_p0_profile(baseline: DataFrame) -> DataFrame:
    return baseline.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("p0_60d_final").alias("n_distinct_p0"),
        F.min("p0_60d_final").alias("min_p0"),
        F.max("p0_60d_final").alias("max_p0"),
    )


def population_counts(ev: DataFrame) -> DataFrame:
    """Counted per anchor, then per customer, so that no row is copied for a second distinct count."""
    per_anchor = ev.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    per_person = per_anchor.groupBy(PERSON).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("anchors"))
    return per_person.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("anchors"), F.lit(0)).alias("n_anchors"),
        F.count(PERSON).alias("n_customers"),
    )


def population_counts_approx(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count with HyperLogLog distinct counts (relative error about `rsd`)."""
    return ev.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct(*KEY), rsd).alias("n_anchors"),
        F.approx_count_distinct(PERSON, rsd).alias("n_customers"),
    )


def dead_anchors(anchors_p0: DataFrame) -> DataFrame:
    return anchors_p0.agg(
        F.count(F.lit(1)).alias("n_anchors"), F.count_if(F.col("p0_60d_final") == 0).alias("n_dead_anchors")
    ).select("*", ratio(F.col("n_dead_anchors"), F.col("n_anchors")).alias("pct_dead_anchors"))


def baseline_probability_bands(anchors_p0: DataFrame) -> DataFrame:
    return anchors_p0.groupBy(p0_band(F.col("p0_60d_final")).alias("p0_bucket")).agg(
        F.count(F.lit(1)).alias("n_anchors")
    )


def ev_by_offer(ev: DataFrame) -> DataFrame:
    return ev.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("expected_value") > 0).alias("n_positive_ev"),
        ratio(F.count_if(F.col("expected_value") > 0), F.count(F.lit(1))).alias("pct_positive_ev"),
        F.min("expected_value").alias("min_ev"),
        F.avg("expected_value").alias("avg_ev"),
        F.max("expected_value").alias("max_ev"),
    )


def selection_roi(alloc: DataFrame) -> DataFrame:
    return budget_summary(alloc).select(
        F.col("n_selected").alias("n_selected_rows"),
        "total_ev",
        "total_cost",
        F.col("roi").alias("roi_ev_per_cost"),
    )


def budget_utilization(alloc: DataFrame, budget: float) -> DataFrame:
    spent = F.sum(F.when(F.col("is_selected"), F.col("offer_cost")))
    return alloc.agg(spent.alias("spent")).select("spent", (F.lit(float(budget)) - F.col("spent")).alias("remaining"))


def top_selected(alloc: DataFrame, ev: DataFrame, value: DataFrame, k: int = 10) -> DataFrame:
    """The first k selected rows in allocation order, with probabilities and expected order value.

    The k rows are broadcast to the option and value tables, so those are
    scanned but never shuffled. Every allocation row comes from an option
    row and an anchor, so the inner joins keep all k rows.
    """
    first = F.broadcast(alloc.where(F.col("is_selected") & (F.col("allocation_rank") <= k)))
    probs = ev.select(*KEY, "offer_type", "p0_60d_final", "p1_60d", "delta_p")
    values = value.select(*KEY, "expected_order_value_at_anchor")
    return (
        probs.join(first, [*KEY, "offer_type"])
        .join(F.broadcast(values.join(first.select(*KEY), list(KEY), "left_semi")), list(KEY))
        .select(
            F.col("allocation_rank").cast("int").alias("rank"),
            *KEY,
            "offer_type",
            "expected_value",
            "ev_per_cost",
            "expected_order_value_at_anchor",
            "p0_60d_final",
            "p1_60d",
            "delta_p",
            "cumulative_cost",
        )
    )


def _first_unselected_rank(alloc: DataFrame) -> Column:
    return alloc.where(~F.col("is_selected")).agg(F.min("allocation_rank")).scalar()


def top_unselected(alloc: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows that missed the cut; they follow the selected prefix."""
    start = _first_unselected_rank(alloc)
    rank = F.col("allocation_rank") - start + 1
    return alloc.where(~F.col("is_selected") & (rank <= k)).select(
        rank.cast("int").alias("rank"),
        *KEY,
        "offer_type",
        "expected_value",
        "offer_cost",
        "ev_per_cost",
        "cumulative_cost",
    )


def selection_rate(alloc: DataFrame) -> DataFrame:
    return alloc.agg(
        F.count_if(F.col("is_selected")).alias("selected_customers"), F.count(F.lit(1)).alias("total_customers")
    ).select("*", ratio(F.col("selected_customers"), F.col("total_customers")).alias("pct_selected"))


def selected_offer_profile(alloc: DataFrame) -> DataFrame:
    return (
        alloc.where(F.col("is_selected"))
        .groupBy("offer_type")
        .agg(
            F.count(F.lit(1)).alias("count_selected"),
            F.avg("offer_cost").alias("avg_cost"),
            F.avg("expected_value").alias("avg_ev"),
        )
    )


def _spread(column: str, suffix: str, median: Column) -> list[Column]:
    c = F.col(column)
    return [
        F.min(c).alias(f"min_{suffix}"),
        F.avg(c).alias(f"avg_{suffix}"),
        F.max(c).alias(f"max_{suffix}"),
        median.alias(f"median_{suffix}"),
    ]


def by_selection(alloc: DataFrame, column: str, suffix: str) -> DataFrame:
    """min, mean, max and exact median of `column` per is_selected value.

    The median comes from a distributed ranking (`group_medians`), not from
    a per-group buffer: with two groups, a buffer would hold half of all
    decisions in one task.
    """
    c = F.col(column)
    spread = alloc.groupBy("is_selected").agg(
        F.min(c).alias(f"min_{suffix}"), F.avg(c).alias(f"avg_{suffix}"), F.max(c).alias(f"max_{suffix}")
    )
    medians = group_medians(alloc, "is_selected", column, f"median_{suffix}")
    return spread.join(F.broadcast(medians), "is_selected", "left").select(
        "is_selected", f"min_{suffix}", f"avg_{suffix}", f"max_{suffix}", f"median_{suffix}"
    )


def selection_medians_approx(alloc: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact min/mean/max with approximate medians (rank error at most 1/accuracy of the group)."""
    aggs = []
    for column, suffix in (("expected_value", "ev"), ("offer_cost", "cost"), ("ev_per_cost", "eff")):
        aggs += _spread(column, suffix, F.percentile_approx(F.col(column), 0.5, accuracy))
    return alloc.groupBy("is_selected").agg(*aggs)


def audit_sample(alloc: DataFrame, k: int = 20) -> DataFrame:
    return alloc.where(F.col("is_selected") & (F.col("allocation_rank") <= k)).select(
        F.col("allocation_rank").cast("int").alias("rank"),
        *KEY,
        "offer_type",
        "offer_cost",
        "expected_value",
        "ev_per_cost",
        "cumulative_cost",
    )


def _ranked_top(grouped: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top k rows of a grouped table by a total order (limit pushed below the sort)."""
    w = Window.orderBy(*order)
    return grouped.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(w))


def baseline_probability_frequencies(ev: DataFrame, k: int = 20) -> DataFrame:
    counts = ev.groupBy("p0_60d_final").agg(F.count(F.lit(1)).alias("n"))
    top = _ranked_top(counts, [F.col("n").desc(), F.col("p0_60d_final").asc_nulls_first()], k)
    return top.select(F.col("rank").cast("int"), "p0_60d_final", "n")


def baseline_probabilities_per_customer(ev: DataFrame, k: int = 20) -> DataFrame:
    counts = ev.groupBy(PERSON).agg(F.count_distinct("p0_60d_final").alias("distinct_p0_values_for_customer"))
    top = _ranked_top(counts, [F.col("distinct_p0_values_for_customer").desc(), F.col(PERSON).asc()], k)
    return top.select(F.col("rank").cast("int"), PERSON, "distinct_p0_values_for_customer")


# ---- chart data -------------------------------------------------------------


def baseline_probability_histogram(anchors_p0: DataFrame, width_micro: int = 5_000) -> DataFrame:
    """Anchor counts per bin of width 0.005 (in millionths), binned exactly on rounded values."""
    return anchors_p0.groupBy(micro_bin_start(F.col("p0_60d_final"), width_micro).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_anchors")
    )


def net_ev_histogram(economics: DataFrame, width_micro: int = 5_000_000) -> DataFrame:
    return economics.groupBy(
        micro_bin_start(F.col("net_ev"), width_micro).alias("bin_start"), "offer_type"
    ).agg(F.count(F.lit(1)).alias("n_options"))


def break_even(economics: DataFrame) -> DataFrame:
    per = economics.groupBy(PERSON).agg(
        F.avg("expected_cost").alias("avg_cost"), F.avg("expected_gain").alias("avg_gain")
    )
    gap = F.col("avg_gain") - F.col("avg_cost")
    return per.select(
        PERSON,
        "avg_cost",
        "avg_gain",
        gap.alias("gap"),
        F.when(gap > 0, F.lit("Positive EV")).otherwise(F.lit("Negative EV")).alias("ev_flag"),
    )


def positive_ev_count(economics: DataFrame) -> DataFrame:
    return economics.agg(F.count_if(F.col("net_ev") > 0).cast("long").alias("n_positive_options"))


def positive_ev_option_percent(economics: DataFrame) -> DataFrame:
    return economics.agg(
        (F.lit(100.0) * ratio(F.count_if(F.col("net_ev") > 0), F.count(F.lit(1)))).alias("pct")
    )


def positive_ev_customer_share(economics: DataFrame) -> DataFrame:
    per_person = economics.groupBy(PERSON).agg(F.max("net_ev").alias("best"))
    return per_person.agg(ratio(F.count_if(F.col("best") > 0), F.count(PERSON)).alias("share"))


def scaled_budget_curve(landscape: DataFrame, unit: float = 10000.0) -> DataFrame:
    return landscape.select(
        "decision_rank",
        *KEY,
        "offer_type",
        (F.col("cumulative_cost") / F.lit(unit)).alias("cumulative_cost_10k"),
        (F.col("cumulative_net_ev") / F.lit(unit)).alias("cumulative_net_ev_10k"),
        "is_selected",
    )


def curve_progress(landscape: DataFrame) -> DataFrame:
    largest = landscape.agg(F.max("decision_rank")).scalar()
    return landscape.select("decision_rank", ratio(F.col("decision_rank"), largest).alias("progress"))


def budget_cut_flag(landscape: DataFrame) -> DataFrame:
    within = F.col("cumulative_cost") <= F.col("total_budget")
    return landscape.select("decision_rank", F.when(within, 1).otherwise(0).alias("within_budget"))


def bucket_volume(freight_base: DataFrame) -> DataFrame:
    return freight_base.groupBy("avg_freight_bucket").agg(
        F.sum("n_customers").cast("long").alias("n_customers"), F.sum("used_fallback").cast("long").alias("used_fallback")
    )


def offer_mix(mix: DataFrame) -> DataFrame:
    per = mix.groupBy("offer_type").agg(F.sum("n_customers").cast("long").alias("n_customers"))
    total = Window.partitionBy()
    # One row per offer type: the window spans at most the catalogue's size.
    return per.select("offer_type", "n_customers", ratio(F.col("n_customers"), F.sum("n_customers").over(total)).alias("share"))


def band_column(label: str) -> str:
    """Column name of a freight band: 'band_0_10' for '0-10', 'band_100_plus' for '100+'."""
    return "band_" + re.sub("[^a-z0-9]+", "_", label.lower().replace("+", " plus")).strip("_")


def offer_bucket_matrix(mix: DataFrame, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """Offer types by freight band; the run's parameters list the bands, so the pivot needs no discovery pass."""
    bands = list(dict.fromkeys((UNKNOWN_BAND, *params.freight_bands)))
    pivoted = mix.groupBy("offer_type").pivot("avg_freight_bucket", bands).agg(F.sum("n_customers"))
    return pivoted.select("offer_type", *[F.col(f"`{b}`").cast("long").alias(band_column(b)) for b in bands])


def order_value_calibration(features: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Per tenth of anchors by expected order value: expected against actual value of the orders that followed.

    Anchors are summed per value, to the nearest millionth, before the values are
    ranked, so equal values share a tenth. A missing value has none below it.
    """
    value, came = F.col("expected_order_value_at_anchor"), F.col("repurchased_60d") == 1
    actual = ratio(F.col("revenue_60d"), F.col("orders_60d"))
    per_value = features.groupBy(to_micro(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("n_anchors"),
        F.sum("used_value_fallback").alias("n_fallback"),
        F.count_if(came).alias("n_returned"),
        F.sum(F.when(came, value)).alias("_expected"),
        F.sum(F.when(came, actual)).alias("_actual"),
        F.sum(F.when(came, F.abs(value - actual))).alias("_error"),
    )
    ranked = running_totals(per_value, (asc("_value"),), {"_so_far": F.col("n_anchors")}, n_rows=n_rows)
    lower = F.when(F.col("_value").isNull(), 0).otherwise(F.col("_so_far") - F.col("n_anchors"))
    everyone = features.agg(F.count(F.lit(1)).alias("n")).scalar()
    sums = ranked.groupBy((1 + F.floor(10 * lower / everyone)).cast("int").alias("tenth")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_anchors", "n_fallback", "n_returned")],
        *[F.sum(c).alias(c) for c in ("_expected", "_actual", "_error")],
    )
    mean = lambda c: ratio(F.col(c), F.col("n_returned"))
    return sums.select(
        "tenth", "n_anchors", "n_fallback", "n_returned",
        mean("_expected").alias("mean_expected"), mean("_actual").alias("mean_actual"), mean("_error").alias("mean_abs_error"),
    )
