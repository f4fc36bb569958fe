"""Withhold offers from a random part of the chosen customers, to measure what the offers change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainwise.operators.history import PERSON
from retainwise.operators.ranking import asc, running_totals

GROUPS = ("offer_type", "avg_freight_bucket")


def holdout(chosen: DataFrame, control_share: float, seed: int) -> DataFrame:
    """`chosen` customers with their `test_group`: 'control' for those who get no offer after all, else 'offer'.

    The customers of an offer and freight band stand in an order drawn by the
    seed. Walking along it adds up the share, from a drawn start below 1, and
    whoever brings the sum to the next whole number is in control. So every
    customer is as likely, and each such group has its share to within one
    customer. The order comes from range-split positions, so the largest group
    isn't sorted in one task.
    """
    if not 0 <= control_share <= 1:
        raise ValueError("control_share must lie in [0, 1]")
    drawn = chosen.withColumn("_draw", F.xxhash64(F.lit(seed), PERSON))
    placed = running_totals(drawn, (asc("_draw"), asc(PERSON)), partition_by=GROUPS, position="_place")
    start = F.pmod(F.xxhash64(F.lit(seed), *GROUPS), F.lit(1000)) / 1000
    reached = lambda place: F.floor(place * F.lit(float(control_share)) + start)
    in_control = reached(F.col("_place")) > reached(F.col("_place") - 1)
    return placed.withColumn("test_group", F.when(in_control, "control").otherwise("offer")).drop("_draw", "_place")
