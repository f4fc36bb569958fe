"""Parameters of a decision run.

Every constant of the decision logic lives here so a run can be repeated
with other thresholds, horizons, budgets or offer catalogues. A params object
is frozen: it is fixed for the whole run and validated before any output.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field, replace

# Freight band labels in ascending order of average freight, with the upper
# edge (inclusive) that closes each band. 'Free' is exactly zero freight and
# '0-10' also takes negative averages; everything above the last edge is '100+'.
FREIGHT_BANDS = ("Free", "0-10", "10-20", "20-30", "31-50", "51-100", "100+")
FREIGHT_UPPER_EDGES = (10.0, 20.0, 30.0, 50.0, 100.0)
UNKNOWN_BAND = "Unknown"

# Recency band labels with their inclusive upper edges in days.
RECENCY_BANDS = ("0-30 days", "31-60 days", "61-90 days", "91-120 days", "120+ days")
RECENCY_UPPER_EDGES = (30, 60, 90, 120)

# Baseline probability report bands (labels use an en dash, U+2013).
P0_BANDS = ("p0=0 (dead)", "0–5%", "5–10%", "10–20%", "20%+")
P0_UPPER_EDGES = (0.05, 0.10, 0.20)

CUSTOMER_ONE_TIME = "One-time Buyer"
CUSTOMER_REPEAT = "Repeat Customer"

NO_OFFER = "no_offer"
FREE_SHIPPING = "free_shipping"


@dataclass(frozen=True)
class Offer:
    """One incentive option.

    cost = value_rate * expected order value + freight_rate * average freight.
    The lift is the assumed rise in 60-day repurchase probability; a lift per
    freight band overrides the flat lift for that band.
    """

    offer_type: str
    value_rate: float = 0.0
    freight_rate: float = 0.0
    lift: float = 0.0
    band_lifts: tuple[tuple[str, float], ...] = ()

    def lift_for(self, band: str) -> float:
        for b, v in self.band_lifts:
            if b == band:
                return v
        return self.lift


# The default catalogue: no offer, two discounts on the order value and free
# shipping, whose lift rises with the customer's freight band.
DEFAULT_OFFERS = (
    Offer(NO_OFFER),
    Offer("discount_5_percent", value_rate=0.05, lift=0.03),
    Offer("discount_10_percent", value_rate=0.10, lift=0.05),
    Offer(
        FREE_SHIPPING,
        freight_rate=1.0,
        lift=0.0,
        band_lifts=(
            (UNKNOWN_BAND, 0.03),
            ("Free", 0.01),
            ("0-10", 0.02),
            ("10-20", 0.03),
            ("20-30", 0.04),
            ("31-50", 0.05),
            ("51-100", 0.07),
            ("100+", 0.08),
        ),
    ),
)


@dataclass(frozen=True)
class DecisionParams:
    """All tunable constants of the decision run, with their defaults."""

    status: str = "delivered"
    churn_days: int = 120
    anchor_rank: int = 2
    horizon_days: int = 60
    margin: float = 0.25
    min_customers: int = 50
    min_orders: int = 2
    budget: float = 10000.0
    tolerance: float = 1e-6
    offers: tuple[Offer, ...] = field(default=DEFAULT_OFFERS)
    freight_bands: tuple[str, ...] = FREIGHT_BANDS
    freight_edges: tuple[float, ...] = FREIGHT_UPPER_EDGES
    recency_bands: tuple[str, ...] = RECENCY_BANDS
    recency_edges: tuple[int, ...] = RECENCY_UPPER_EDGES

    def __post_init__(self) -> None:
        problems = []
        if self.budget < 0:
            problems.append(f"budget must not be negative, got {self.budget}")
        for o in self.offers:
            if o.value_rate < 0 or o.freight_rate < 0:
                problems.append(f"offer {o.offer_type!r} has a negative cost rate")
        if self.horizon_days < 1:
            problems.append("horizon_days must be at least 1")
        if self.anchor_rank < 1:
            problems.append("anchor_rank must be at least 1")
        if self.min_customers < 0 or self.min_orders < 0 or self.churn_days < 0:
            problems.append("thresholds must not be negative")
        if not 0 <= self.margin <= 1:
            problems.append("margin must lie in [0, 1]")
        # Zero freight and everything above the last edge are bands of their own.
        for name, labels, edges, more in (
            ("freight", self.freight_bands, self.freight_edges, 2),
            ("recency", self.recency_bands, self.recency_edges, 1),
        ):
            if len(set(labels)) != len(edges) + more:
                problems.append(f"{len(edges)} {name} edges need {len(edges) + more} different labels")
            if any(a >= b for a, b in zip(edges, edges[1:])):
                problems.append(f"{name} edges must ascend")
        types = [o.offer_type for o in self.offers]
        if len(set(types)) != len(types):
            problems.append("offer types must be unique")
        if problems:
            raise ValueError("; ".join(problems))

    @property
    def max_lift(self) -> float:
        return max(
            [o.lift for o in self.offers] + [v for o in self.offers for _, v in o.band_lifts]
        )

    def with_(self, **changes) -> "DecisionParams":
        return replace(self, **changes)

    def digest(self) -> str:
        """Stable short id of the parameter set, used to key stored stages."""
        blob = json.dumps(asdict(self), sort_keys=True, default=str).encode()
        return hashlib.sha1(blob).hexdigest()[:12]


DEFAULT_PARAMS = DecisionParams()
