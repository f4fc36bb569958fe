"""Range-split running totals equal a plain window, for any number of ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retainwise.operators.ranking import ROWS_PER_RANGE_CONF, asc, desc, group_medians, running_totals, sort_columns

ORDER = (desc("score", nulls_last=True), asc("id"))


def _rows(n: int, groups: int, seed: int = 3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        score = None if rng.random() < 0.05 else rng.choice([1.5, 2.0, 2.0, 3.25, -1.0, 0.0])
        # One hot group holds about a third of the rows.
        g = "hot" if rng.random() < 0.35 else f"g{rng.randrange(groups)}"
        out.append((i, g, score, rng.randrange(-50, 100)))
    return out


def _plain(df, partition_by):
    w = (Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()).orderBy(*sort_columns(ORDER))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "id", F.row_number().over(w).alias("pos"), F.sum("amount").over(running).alias("total")
    )


@pytest.mark.parametrize("n_ranges", [1, 3, 300])
@pytest.mark.parametrize("partition_by", [(), ("grp",)])
def test_running_totals_equal_plain_window(spark, n_ranges, partition_by):
    df = spark.createDataFrame(_rows(2000, 7), "id long, grp string, score double, amount long")
    got = running_totals(
        df, ORDER, {"total": F.col("amount")}, partition_by=partition_by, position="pos", n_ranges=n_ranges
    ).select("id", "pos", "total")
    want = _plain(df, partition_by)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, grp string, score double, amount long")
    out = running_totals(df, ORDER, {"total": F.col("amount")}, position="pos", n_ranges=8)
    assert out.count() == 0
    assert {"pos", "total"} <= set(out.columns)


def test_result_does_not_depend_on_input_partitioning(spark):
    df = spark.createDataFrame(_rows(1500, 3, seed=9), "id long, grp string, score double, amount long")
    a = running_totals(df, ORDER, {"total": F.col("amount")}, position="pos", n_ranges=5)
    b = running_totals(df.repartition(11), ORDER, {"total": F.col("amount")}, position="pos", n_ranges=5)
    cols = ["id", "pos", "total"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


@pytest.mark.parametrize("n_ranges", [1, 4, 32])
def test_group_medians_equal_a_brute_force_median(spark, n_ranges):
    rng = random.Random(21)
    rows = []
    # Group sizes: odd, even, one row, all NULL; many ties; one group far larger than the rest.
    for g, size in (("big", 1501), ("even", 40), ("one", 1), ("nulls", 5)):
        for _ in range(size):
            v = None if g == "nulls" or rng.random() < 0.03 else float(rng.choice([1, 2, 2, 3, 5, 8, 13, 13]))
            rows.append((g, v))
    df = spark.createDataFrame(rows, "grp string, v double")
    got = {r[0]: r[1] for r in group_medians(df, "grp", "v", "median", n_ranges=n_ranges).collect()}
    for g in ("big", "even", "one"):
        values = sorted(v for k, v in rows if k == g and v is not None)
        n = len(values)
        lo, hi = values[(n - 1) // 2], values[n // 2]
        assert got[g] == lo + (hi - lo) * 0.5
    assert "nulls" not in got


def test_range_size_comes_from_the_session_and_must_be_positive(spark):
    df = spark.createDataFrame(_rows(500, 7), "id long, grp string, score double, amount long")
    want = sorted(tuple(r) for r in _plain(df, ("grp",)).collect())
    spark.conf.set(ROWS_PER_RANGE_CONF, "40")
    try:
        got = running_totals(df, ORDER, {"total": F.col("amount")}, partition_by=("grp",), position="pos")
        assert sorted(tuple(r) for r in got.select("id", "pos", "total").collect()) == want
        spark.conf.set(ROWS_PER_RANGE_CONF, "0")
        with pytest.raises(ValueError):
            running_totals(df, ORDER, {"total": F.col("amount")}, position="pos")
    finally:
        spark.conf.unset(ROWS_PER_RANGE_CONF)
