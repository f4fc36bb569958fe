"""The approximate reports stay within the error that their parameters promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retainwise.operators import reports

PERSONS, ANCHORS_EACH, OPTIONS = 20_000, 3, 4


def test_distinct_counts_are_close(spark):
    n = PERSONS * ANCHORS_EACH * OPTIONS
    anchor = F.floor(F.col("id") / OPTIONS)
    person = F.concat(F.lit("person-"), F.floor(anchor / ANCHORS_EACH))
    others = [c for c in reports.KEY if c != reports.PERSON]
    ev = spark.range(n).select(person.alias(reports.PERSON), *[anchor.alias(c) for c in others])
    row = reports.population_counts_approx(ev, rsd=0.01).first()
    assert row["n_rows"] == n
    # Three standard deviations.
    assert row["n_anchors"] == pytest.approx(PERSONS * ANCHORS_EACH, rel=0.03)
    assert row["n_customers"] == pytest.approx(PERSONS, rel=0.03)


def test_medians_are_close_in_rank(spark):
    n, accuracy = 50_000, 1000
    # Both groups hold 0 .. n-1 in mixed order, so a value is its own rank.
    value = (F.col("id") * 7919 % n).cast("double")
    columns = [value.alias(c) for c in ("expected_value", "offer_cost", "ev_per_cost")]
    rows = spark.range(2 * n).select((F.col("id") < n).alias("is_selected"), *columns)
    found = reports.selection_medians_approx(rows, accuracy).collect()
    assert {row["is_selected"] for row in found} == {True, False}
    for row in found:
        for suffix in ("ev", "cost", "eff"):
            assert (row[f"min_{suffix}"], row[f"max_{suffix}"]) == (0, n - 1)
            assert row[f"median_{suffix}"] == pytest.approx(n / 2, abs=n / accuracy + 1)
