"""Band edges, labels and option costs, with every expected value worked out by hand."""

from __future__ import annotations

import pytest

from retainwise.config import DEFAULT_PARAMS
from retainwise.operators import history as hi
from retainwise.operators import reports as rp


def test_recency_bands_and_churn(spark):
    days = {0: "0-30 days", 30: "0-30 days", 31: "31-60 days", 60: "31-60 days", 61: "61-90 days", 90: "61-90 days",
            91: "91-120 days", 120: "91-120 days", 121: "120+ days", 900: "120+ days"}
    facts = spark.createDataFrame([(str(d), 1 + d % 2, d) for d in days], "customer_unique_id string, num_orders long, recency_days int")
    assert {r["recency_days"]: r["recency_bucket"] for r in hi.recency_buckets(facts).collect()} == days
    for r in hi.churn_labels(facts, DEFAULT_PARAMS).collect():
        assert r["churn_flag"] == (r["recency_days"] in (121, 900))
        assert r["customer_type"] == ("Repeat Customer" if r["recency_days"] % 2 else "One-time Buyer")


def test_freight_bands(spark):
    bands = {"0.00": "Free", "-3.00": "0-10", "0.01": "0-10", "10.00": "0-10", "10.01": "10-20", "20.00": "10-20", "20.01": "20-30", "30.00": "20-30",
             "30.01": "31-50", "50.00": "31-50", "50.01": "51-100", "100.00": "51-100", "100.01": "100+", None: "100+"}
    rows = spark.createDataFrame([("p", "One-time Buyer", 0, f) for f in bands], "customer_unique_id string, customer_type string, churn_flag int, f string")
    rows = rows.selectExpr("*", "cast(f as decimal(22,2)) as freight_dec")
    assert {(r["order_freight"], r["freight_bucket"]) for r in hi.order_freight_buckets(rows).collect()} == {(None if f is None else float(f), b) for f, b in bands.items()}


def test_other_bands(spark):
    params = DEFAULT_PARAMS.with_(
        freight_bands=("none", "low", "high"), freight_edges=(15.0,), recency_bands=("new", "old"), recency_edges=(45,)
    )
    facts = spark.createDataFrame([(str(d), 1, d) for d in (0, 45, 46)], "customer_unique_id string, num_orders long, recency_days int")
    got = {r["recency_days"]: r["recency_bucket"] for r in hi.recency_buckets(facts, params).collect()}
    assert got == {0: "new", 45: "new", 46: "old"}
    rows = spark.createDataFrame([("p", "One-time Buyer", 0, f) for f in (0.0, 15.0, 15.01)], "customer_unique_id string, customer_type string, churn_flag int, f double")
    rows = rows.selectExpr("*", "cast(f as decimal(22,2)) as freight_dec")
    got = {r["order_freight"]: r["freight_bucket"] for r in hi.order_freight_buckets(rows, params).collect()}
    assert got == {0.0: "none", 15.0: "low", 15.01: "high"}


def test_matrix_has_the_bands_of_the_run(spark):
    params = DEFAULT_PARAMS.with_(freight_bands=("none", "low", "high 15+"), freight_edges=(15.0,))
    mix = spark.createDataFrame([("a", "low", 3), ("a", "high 15+", 2), ("b", "Unknown", 1)], "offer_type string, avg_freight_bucket string, n_customers long")
    got = rp.offer_bucket_matrix(mix, params)
    assert got.columns == ["offer_type", "band_unknown", "band_none", "band_low", "band_high_15_plus"]
    assert {tuple(r) for r in got.collect()} == {("a", None, None, 3, 2), ("b", 1, None, None, None)}
    assert rp.offer_bucket_matrix(mix).columns[1:] == [
        "band_unknown", "band_free", "band_0_10", "band_10_20", "band_20_30", "band_31_50", "band_51_100", "band_100_plus"
    ]


@pytest.mark.parametrize("changes", [{"freight_edges": (10.0,)}, {"recency_edges": (30, 60, 60, 120)}, {"recency_bands": ("a", "b", "c", "d", "d")}])
def test_bands_that_do_not_fit_are_refused(changes):
    with pytest.raises(ValueError):
        DEFAULT_PARAMS.with_(**changes)
