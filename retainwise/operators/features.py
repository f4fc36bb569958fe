"""Anchors, point-in-time features and the baseline repurchase probability.

An anchor is one decision date per repeat customer: the second-latest dated
spine order. Features use only orders delivered on or before the anchor; the
outcome is what the customer bought in the horizon after it. All three come
from one join of the anchors to the spine on the person and one conditional
aggregate, rather than three separate range joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainwise.config import UNKNOWN_BAND, DecisionParams
from retainwise.functions.expressions import exact_mean, freight_band, ratio
from retainwise.operators.history import PERSON

KEY = (PERSON, "anchor_date")


def anchors(spine: DataFrame, params: DecisionParams) -> DataFrame:
    """The `anchor_rank`-th latest dated spine row per person, if the horizon still fits.

    Rows, not distinct dates, are ranked, so two orders on the latest day make
    that day the anchor. A person whose anchor is closer than `horizon_days`
    to the latest spine date is dropped; no earlier anchor is tried.
    """
    dated = spine.where(F.col("order_date").isNotNull())
    latest = dated.agg(F.max("order_date")).scalar()
    w = Window.partitionBy(PERSON).orderBy(F.col("order_date").desc())
    return (
        dated.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == params.anchor_rank)
        .where(F.col("order_date") <= F.date_sub(latest, params.horizon_days))
        .select(PERSON, "customer_type", "churn_flag", F.col("order_date").alias("anchor_date"))
    )


def daily_history(spine: DataFrame) -> DataFrame:
    """Dated spine orders summed per person and delivery day, with exact decimal money.

    A person contributes at most one row per calendar day, however many
    orders they place, so joining this table to the anchors on the person is
    balanced even when one reseller holds a large share of all orders. The
    partial aggregate runs before the shuffle.
    """
    return (
        spine.where(F.col("order_date").isNotNull())
        .groupBy(PERSON, "order_date")
        .agg(
            F.count(F.lit(1)).alias("day_orders"),
            F.sum("value_dec").alias("day_value"),
            F.sum("freight_dec").alias("day_freight"),
            F.count("freight_dec").alias("day_freight_n"),
        )
    )


def anchor_history(anchor_rows: DataFrame, spine: DataFrame, params: DecisionParams, how: str = "inner") -> DataFrame:
    """Per anchor, exact aggregates of the history before it and the horizon after it.

    With `how` "left", anchors of persons without a dated order stay, with an empty history.

    One equi-join of the anchors to the daily history on the person (each
    anchored person has one anchor, and at most one daily row per day) and
    one grouped aggregate whose date conditions sit inside the aggregate
    functions. Undated orders are in neither window.
    """
    joined = anchor_rows.join(daily_history(spine), PERSON, how)
    d, a = F.col("order_date"), F.col("anchor_date")
    pre = d <= a
    post = (d > a) & (d <= F.date_add(a, params.horizon_days))

    def total(condition, column: str):
        return F.sum(F.when(condition, F.col(column)))

    return joined.groupBy(PERSON, "anchor_date", "customer_type", "churn_flag").agg(
        F.coalesce(total(pre, "day_orders"), F.lit(0)).alias("n_pre"),
        total(pre, "day_value").alias("value_pre"),
        total(pre, "day_freight").alias("freight_pre"),
        F.coalesce(total(pre, "day_freight_n"), F.lit(0)).alias("freight_pre_n"),
        F.coalesce(total(post, "day_orders"), F.lit(0)).alias("n_post"),
        total(post, "day_value").alias("value_post"),
        total(post, "day_freight").alias("freight_post"),
        F.min(F.when(post, d)).alias("first_post"),
    )


def anchor_stats(hist: DataFrame, params: DecisionParams, carry: Sequence[str] = ()) -> DataFrame:
    """Per anchor: freight band, own value history and horizon outcome (before any baseline).

    A projection of the per-anchor aggregate; every per-anchor view below is
    a projection of this table, joined at most to a broadcast lookup. Columns
    named in `carry` are kept here and in the features.
    """
    avg_freight = exact_mean(F.col("freight_pre"), F.col("freight_pre_n"))
    revenue = F.coalesce(F.col("value_post").cast("double"), F.lit(0.0))
    return hist.select(
        *carry,
        *KEY,
        "customer_type",
        "churn_flag",
        avg_freight.alias("avg_freight"),
        freight_band(avg_freight, UNKNOWN_BAND, params).alias("avg_freight_bucket"),
        F.col("n_pre").cast("long").alias("n_orders_pre_anchor"),
        exact_mean(F.col("value_pre"), F.col("n_pre")).alias("avg_order_value_pre_anchor"),
        F.when(F.col("n_post") > 0, 1).otherwise(0).alias("repurchased_60d"),
        F.col("n_post").cast("long").alias("orders_60d"),
        revenue.alias("revenue_60d"),
        F.coalesce(F.col("freight_post").cast("double"), F.lit(0.0)).alias("freight_60d"),
        (F.lit(params.margin) * revenue).alias("profit_60d"),
        F.datediff(F.col("first_post"), F.col("anchor_date")).alias("days_to_next_order"),
    )


def freight_at_anchor(stats: DataFrame) -> DataFrame:
    return stats.select(*KEY, "customer_type", "churn_flag", "avg_freight", "avg_freight_bucket")


def outcomes(stats: DataFrame) -> DataFrame:
    return stats.select(
        *KEY, "repurchased_60d", "orders_60d", "revenue_60d", "freight_60d", "profit_60d", "days_to_next_order"
    )


def bucket_baseline(stats: DataFrame, params: DecisionParams, by: Sequence[str] = ()) -> DataFrame:
    """Repurchase rate per freight band, with the overall rate for sparse bands.

    The grouped table has one row per band label, a fixed set, so the overall
    rate is a window over at most eight rows. With `by`, such as a cutoff date,
    each of its values has a baseline of its own.
    """
    per_band = stats.groupBy(*by, "avg_freight_bucket").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("repurchased_60d").alias("_rep")
    )
    everything = Window.partitionBy(*by)
    overall = ratio(F.sum("_rep").over(everything), F.sum("n_customers").over(everything))
    dense = F.col("n_customers") >= params.min_customers
    return per_band.select(
        *by,
        "avg_freight_bucket",
        "n_customers",
        ratio(F.col("_rep"), F.col("n_customers")).alias("bucket_p0_60d"),
        overall.alias("overall_p0_60d"),
    ).select(
        "*",
        F.when(dense, F.col("bucket_p0_60d")).otherwise(F.col("overall_p0_60d")).alias("p0_60d_final"),
        F.when(dense, 0).otherwise(1).alias("used_fallback"),
    )


def customer_baseline(stats: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each anchor with its band's final probability; the band table is broadcast (at most 8 rows)."""
    bands = baseline.select("avg_freight_bucket", "p0_60d_final", "used_fallback")
    return stats.join(F.broadcast(bands), "avg_freight_bucket").select(
        *KEY, "avg_freight_bucket", "p0_60d_final", "used_fallback"
    )


def _with_value(stats: DataFrame, fallback_values: DataFrame, params: DecisionParams, by: Sequence[str] = ()) -> DataFrame:
    enough = F.col("n_orders_pre_anchor") >= params.min_orders
    expected = F.when(enough, F.col("avg_order_value_pre_anchor")).otherwise(F.col("avg_next_order_value"))
    return stats.join(F.broadcast(fallback_values), [*by, "customer_type"], "left").select(
        "*",
        expected.alias("expected_order_value_at_anchor"),
        F.when(enough, 0).otherwise(1).alias("used_value_fallback"),
        (F.lit(params.margin) * expected).alias("expected_profit_at_anchor"),
    )


def value_at_anchor(stats: DataFrame, fallback_values: DataFrame, params: DecisionParams) -> DataFrame:
    """Expected order value: own pre-anchor mean with enough orders, else the type's second-order mean.

    The fallback table has one row per customer type (two labels), so it is broadcast.
    """
    return _with_value(stats, fallback_values, params).select(
        *KEY,
        "customer_type",
        "n_orders_pre_anchor",
        "avg_order_value_pre_anchor",
        "avg_next_order_value",
        "expected_order_value_at_anchor",
        "used_value_fallback",
        "expected_profit_at_anchor",
    )


FEATURE_COLUMNS = (
    *KEY,
    "customer_type",
    "churn_flag",
    "avg_freight",
    "avg_freight_bucket",
    "p0_60d_final",
    "used_fallback",
    "n_orders_pre_anchor",
    "avg_order_value_pre_anchor",
    "avg_next_order_value",
    "expected_order_value_at_anchor",
    "used_value_fallback",
    "expected_profit_at_anchor",
    "repurchased_60d",
    "orders_60d",
    "revenue_60d",
    "freight_60d",
    "profit_60d",
    "days_to_next_order",
)


def anchor_features(
    stats: DataFrame, baseline: DataFrame, fallback_values: DataFrame, params: DecisionParams, by: Sequence[str] = ()
) -> DataFrame:
    """One row per anchor with every feature the offer stage and the reports need.

    Both lookups (bands, customer types) are broadcast, so this adds no shuffle
    to the per-anchor aggregate. With `by`, both have rows for each of its values.
    """
    carried = [c for c in stats.columns if c not in FEATURE_COLUMNS]
    bands = baseline.select(*by, "avg_freight_bucket", "p0_60d_final", "used_fallback")
    return (
        _with_value(stats, fallback_values, params, by)
        .join(F.broadcast(bands), [*by, "avg_freight_bucket"])
        .select(*carried, *FEATURE_COLUMNS)
    )
