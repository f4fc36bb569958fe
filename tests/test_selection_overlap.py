"""Overlap of two allocations against a brute force, and the learned-against-band job."""

from __future__ import annotations

import datetime as dt

import pytest

from retainwise.operators import allocation as al

D = dt.date(2018, 5, 1)
SCHEMA = "customer_unique_id string, anchor_date date, offer_cost double, expected_value double, is_selected boolean"

# Allocations made up for the test: shared, one-sided and unselected anchors.
FIRST = [("a", 1.0, 2.0, True), ("b", 2.5, 1.0, True), ("c", 4.0, 0.5, False), ("d", 0.0, 3.0, True)]
SECOND = [("a", 1.5, 2.5, True), ("c", 4.0, 0.7, True), ("d", 0.0, 3.0, False), ("e", 9.0, 1.0, False)]


def _frame(spark, rows):
    return spark.createDataFrame([(k, D, c, v, s) for k, c, v, s in rows], SCHEMA)


def _brute(first, second):
    a = {k: (c, v) for k, c, v, s in first if s}
    b = {k: (c, v) for k, c, v, s in second if s}
    groups = {"both": a.keys() & b.keys(), "x_only": a.keys() - b.keys(), "y_only": b.keys() - a.keys()}
    out = {}
    for name, keys in groups.items():
        def total(side, i):
            vals = [side[k][i] for k in keys if k in side]
            return sum(vals) if vals else None
        out[name] = (len(keys), total(a, 0), total(a, 1), total(b, 0), total(b, 1))
    return out


def test_overlap_equals_brute_force(spark):
    got = {r["selection"]: tuple(r)[1:] for r in al.selection_overlap(_frame(spark, FIRST), _frame(spark, SECOND), ("x", "y")).collect()}
    want = _brute(FIRST, SECOND)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0]
        for gv, wv in zip(g[1:], w[1:]):
            assert (gv is None and wv is None) or gv == pytest.approx(wv)


def test_empty_groups_are_reported(spark):
    same = _frame(spark, FIRST)
    got = {r["selection"]: r["n_anchors"] for r in al.selection_overlap(same, same, ("x", "y")).collect()}
    assert got == {"both": 3, "x_only": 0, "y_only": 0}
