"""Offer economics: cost, lift, offered probability and expected value per option.

Each anchor fans out into one row per offer of the catalogue with a single
`explode` of literal structs, so the per-anchor features are scanned once and
every option column is a projection; no join back to the anchors is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainwise.config import NO_OFFER, DecisionParams, Offer
from retainwise.functions.expressions import clamp01
from retainwise.operators.features import KEY


def safe_value() -> Column:
    """Expected order value with a missing value read as 0."""
    return F.coalesce(F.col("expected_order_value_at_anchor"), F.lit(0.0))


def safe_freight() -> Column:
    """Average freight with a missing average read as 0 (free shipping then costs nothing)."""
    return F.coalesce(F.col("avg_freight"), F.lit(0.0))


def offer_cost(offer: Offer, value: Column, freight: Column) -> Column:
    """cost = value_rate * V + freight_rate * F, keeping only the non-zero terms."""
    terms = []
    if offer.value_rate:
        terms.append(F.lit(offer.value_rate) * value)
    if offer.freight_rate:
        terms.append(freight if offer.freight_rate == 1.0 else F.lit(offer.freight_rate) * freight)
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def offer_lift(offer: Offer, band: Column) -> Column:
    """The offer's assumed lift for a freight band; unlisted bands take the flat lift."""
    if not offer.band_lifts:
        return F.lit(float(offer.lift))
    expr = None
    for b, v in offer.band_lifts:
        expr = F.when(band == b, F.lit(float(v))) if expr is None else expr.when(band == b, F.lit(float(v)))
    return expr.otherwise(F.lit(float(offer.lift)))


def _options(params: DecisionParams) -> Column:
    band = F.col("avg_freight_bucket")
    return F.array(
        *[
            F.struct(
                F.lit(o.offer_type).alias("offer_type"),
                offer_cost(o, F.col("expected_order_value_safe"), F.col("avg_freight_safe")).alias("offer_cost"),
                offer_lift(o, band).alias("assumed_lift"),
            )
            for o in params.offers
        ]
    )


def offer_costs(features: DataFrame, params: DecisionParams) -> DataFrame:
    """One costed row per anchor and offer, with the lift assumed for the anchor's band."""
    safe = features.select(
        "*", safe_value().alias("expected_order_value_safe"), safe_freight().alias("avg_freight_safe")
    )
    return safe.select("*", F.inline(_options(params)))


def expected_options(features: DataFrame, params: DecisionParams) -> DataFrame:
    """Every anchor with every offer type: the rows that an option table must have."""
    offers = F.array(*[F.lit(o.offer_type) for o in params.offers])
    return features.select(*KEY, F.explode(offers).alias("offer_type"))


def lift_assumptions(features: DataFrame, params: DecisionParams) -> DataFrame:
    """Observed freight bands x offers with the assumed lift (a grid of at most 8 x offers rows)."""
    bands = features.select("avg_freight_bucket").distinct()
    grid = F.array(*[F.struct(F.lit(o.offer_type).alias("offer_type")) for o in params.offers])
    exploded = bands.select("avg_freight_bucket", F.inline(grid))
    lift = None
    band = F.col("avg_freight_bucket")
    for o in params.offers:
        cond = F.col("offer_type") == o.offer_type
        lift = F.when(cond, offer_lift(o, band)) if lift is None else lift.when(cond, offer_lift(o, band))
    return exploded.select("avg_freight_bucket", "offer_type", lift.otherwise(F.lit(0.0)).alias("assumed_lift"))


def with_probabilities(costed: DataFrame) -> DataFrame:
    """p1 = p0 + lift clamped to [0, 1]; delta_p is exactly the lift unless the clamp bites."""
    p0, lift = F.col("p0_60d_final"), F.col("assumed_lift")
    raw = p0 + lift
    p1 = clamp01(raw)
    delta = F.when((raw >= 0) & (raw <= 1), lift).otherwise(p1 - p0)
    return costed.select("*", p1.alias("p1_60d"), delta.alias("delta_p"))


def with_expected_value(probs: DataFrame) -> DataFrame:
    """Revenue gain delta_p * V minus the full offer cost; positive strictly above 0."""
    gain = F.col("delta_p") * F.col("expected_order_value_safe")
    ev = gain - F.col("offer_cost")
    return probs.select("*", gain.alias("incremental_revenue"), ev.alias("expected_value"), (ev > 0).alias("is_positive_ev"))


def option_table(features: DataFrame, params: DecisionParams) -> DataFrame:
    """Every anchor x offer row with cost, probabilities and expected value."""
    return with_expected_value(with_probabilities(offer_costs(features, params)))


def offer_costs_view(options: DataFrame) -> DataFrame:
    return options.select(
        *KEY,
        "customer_type",
        "expected_order_value_safe",
        "avg_freight_safe",
        "offer_type",
        "offer_cost",
        "avg_freight_bucket",
    )


def offer_probabilities(options: DataFrame) -> DataFrame:
    return options.select(
        *KEY, "offer_type", "avg_freight_bucket", "p0_60d_final", "assumed_lift", "p1_60d", "delta_p"
    )


EV_COLUMNS = (
    *KEY,
    "offer_type",
    "p0_60d_final",
    "p1_60d",
    "delta_p",
    "expected_order_value_safe",
    "offer_cost",
    "incremental_revenue",
    "expected_value",
    "is_positive_ev",
)


def expected_value(options: DataFrame) -> DataFrame:
    return options.select(*EV_COLUMNS)


def real_offers(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("offer_type") != NO_OFFER)
