"""Band labels, exact means, micro-units and probability clamping.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retainwise.config import (
    DEFAULT_PARAMS,
    P0_BANDS,
    P0_UPPER_EDGES,
    DecisionParams,
)

MICRO = 1_000_000


def freight_band(freight: Column, null_label: str | None, params: DecisionParams = DEFAULT_PARAMS) -> Column:
    """Band of a freight amount.

    By default exactly 0 is 'Free', anything up to 10 (negative included) is '0-10',
    then (10, 20], (20, 30], (30, 50], (50, 100] and '100+' above. A NULL
    amount gets `null_label`, or falls through to '100+' when it is None.
    """
    free, *closed = params.freight_bands
    expr = F.when(freight == 0, F.lit(free))
    if null_label is not None:
        expr = F.when(freight.isNull(), F.lit(null_label)).when(freight == 0, F.lit(free))
    for edge, label in zip(params.freight_edges, closed):
        expr = expr.when(freight <= edge, F.lit(label))
    return expr.otherwise(F.lit(closed[-1]))


def recency_band(days: Column, params: DecisionParams = DEFAULT_PARAMS) -> Column:
    """By default '0-30 days' ... '91-120 days' with inclusive edges, else '120+ days'."""
    expr = None
    low = 0
    for edge, label in zip(params.recency_edges, params.recency_bands):
        cond = days.between(low, edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = edge + 1
    return expr.otherwise(F.lit(params.recency_bands[-1]))


def p0_band(p0: Column) -> Column:
    """Report band of a baseline probability; upper edges are strict."""
    dead, *rest = P0_BANDS
    expr = F.when(p0 == 0, F.lit(dead))
    for edge, label in zip(P0_UPPER_EDGES, rest):
        expr = expr.when(p0 < edge, F.lit(label))
    return expr.otherwise(F.lit(rest[-1]))


def exact_mean(decimal_sum: Column, count: Column) -> Column:
    """Mean of decimal money as double(exact sum) / count; NULL on no rows.

    Summing as decimal keeps the result independent of row order, which a
    double sum is not.
    """
    return F.try_divide(decimal_sum.cast("double"), count.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_micro(x: Column) -> Column:
    """Round a double to whole millionths, as a long: floor(x * 1e6 + 0.5)."""
    return F.floor(x * F.lit(float(MICRO)) + F.lit(0.5)).cast("long")


def from_micro(m: Column) -> Column:
    return m.cast("double") / F.lit(float(MICRO))


def micro_bin_start(x: Column, width_micro: int) -> Column:
    """Largest multiple of the width not above x, computed on millionths."""
    m = to_micro(x)
    return from_micro(m - F.pmod(m, F.lit(width_micro).cast("long")))


def clamp01(x: Column) -> Column:
    """Clamp to [0, 1]; NULL stays NULL (unlike least/greatest)."""
    return F.when(x > 1, F.lit(1.0)).when(x < 0, F.lit(0.0)).otherwise(x)
