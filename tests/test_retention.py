"""Retention reports and the stream lag equal a brute-force count over the collected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from compare import diff_rows

from retainwise.config import DEFAULT_PARAMS, FREE_SHIPPING
from retainwise.plans import jobs
from retainwise.sources.raw import read_table
from retainwise.streaming.lag import stream_summary_lag, summary_lag

HORIZON = DEFAULT_PARAMS.horizon_days


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def people(spark, location):
    """Dated spine rows per person in sequence: (date, order id, value, freight)."""
    out = defaultdict(list)
    for r in jobs.order_spine(spark, location).orderBy("order_sequence").collect():
        if r["order_delivered_customer_date"]:
            out[r["customer_unique_id"]].append(
                (r["order_delivered_customer_date"], r["order_id"], r["order_value"], r["order_freight"])
            )
    return out


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _latest(people):
    return max(rows[-1][0] for rows in people.values())


def _back(rows, day):
    return any(0 < (r[0] - day).days <= HORIZON for r in rows)


def test_cohorts(spark, location, people):
    def number(day):
        return day.year * 12 + day.month - 1

    sizes, active, revenue = defaultdict(int), defaultdict(set), defaultdict(float)
    for person, rows in people.items():
        first = number(rows[0][0])
        sizes[first] += 1
        for day, _, value, _ in rows:
            active[first, number(day)].add(person)
            revenue[first, number(day)] += value
    want = []
    for first, size in sizes.items():
        for month in range(first, number(_latest(people)) + 1):
            n = len(active[first, month])
            want.append((dt.date(first // 12, first % 12 + 1, 1), month - first, size, n, n / size, revenue[first, month]))
    assert diff_rows(_rows(jobs.cohort_retention(spark, location)), want) is None


def test_categories(spark, location, people):
    names = dict(_rows(read_table(spark, location, "category_names")))
    products = dict(_rows(read_table(spark, location, "products")))
    bought = defaultdict(set)
    for order, product in _rows(read_table(spark, location, "order_lines").select("order_id", "product_id")):
        name = products.get(product)
        bought[order].add((names.get(name) or name or "unknown").strip(" ").lower())
    counts = defaultdict(lambda: [0, 0])
    for rows in people.values():
        if (_latest(people) - rows[0][0]).days >= HORIZON:
            for category in bought[rows[0][1]]:
                counts[category][0] += 1
                counts[category][1] += _back(rows, rows[0][0])
    want = [(c, n, back, back / n) for c, (n, back) in counts.items()]
    assert diff_rows(_rows(jobs.category_retention(spark, location)), want) is None


def test_reorder_curve(spark, location, people):
    waits = []
    for rows in people.values():
        days = [r[0] for r in rows]
        waits += [((b - a).days, True) for a, b in zip(days, days[1:])] + [((_latest(people) - days[-1]).days, False)]
    want, still = [], 1.0
    for length in sorted({w for w, again in waits if again}):
        waiting, reorders = sum(w >= length for w, _ in waits), waits.count((length, True))
        still *= 1 - reorders / waiting
        want.append((length, waiting, reorders, 1 - still))
    assert diff_rows(_rows(jobs.reorder_curve(spark, location)), want) is None


def test_shipping_evidence(spark, location, people):
    edges = ((10, "0-10"), (20, "10-20"), (30, "20-30"), (50, "31-50"), (100, "51-100"), (math.inf, "100+"))
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for rows in people.values():
        for day, _, _, freight in rows:
            if freight is None or freight < 0 or (_latest(people) - day).days < HORIZON:
                continue
            before = [r[3] for r in rows if r[0] < day and r[3] is not None]
            mean = round(sum(before) / len(before), 9) if before else None
            band = "Unknown" if mean is None else "Free" if mean == 0 else next(b for e, b in edges if mean <= e)
            paid = freight > 0
            counts[band][paid] += 1
            counts[band][2 + paid] += _back(rows, day)
    offer = next(o for o in DEFAULT_PARAMS.offers if o.offer_type == FREE_SHIPPING)
    want = []
    for band, (free, paid, free_back, paid_back) in counts.items():
        a, b = free_back / free if free else None, paid_back / paid if paid else None
        both = free and paid
        error = math.sqrt(a * (1 - a) / free + b * (1 - b) / paid) if both else None
        want.append((band, free, paid, a, b, a - b if both else None, error, offer.lift_for(band)))
    assert diff_rows(_rows(jobs.shipping_lift_evidence(spark, location)), want) is None


def test_stream_lag_of_stored_records(spark, location):
    files = set(_rows(read_table(spark, location, "stream_files")))
    batches = set(_rows(read_table(spark, location, "stream_batches")))
    written = {b[0] for b in batches if b[3] is not None}
    want = []
    for job in {f[1] for f in files} | {b[1] for b in batches}:
        behind = sum(b[1] == job and b[3] is None for b in batches)
        waiting = [f[2] for f in files if f[1] == job and f[3] not in written]
        since = min((t for t in waiting if t), default=None)
        want.append((job, behind, len(waiting), since, not behind and not waiting))
    assert diff_rows(_rows(stream_summary_lag(spark, location)), want) is None


def test_stream_lag_by_hand(spark):
    t = dt.datetime(2023, 1, 1)
    files = [("f1", "a", t, 1), ("f1", "a", t, 1), ("f2", "a", t, None), ("f3", "b", t, 2), ("f4", "c", t, 9)]
    batches = [(1, "a", t, t), (2, "b", t, None), (2, "b", t, None), (3, "d", t, t)]
    got = summary_lag(
        spark.createDataFrame(files, "file_id string, job_name string, arrived_at timestamp_ntz, batch_id bigint"),
        spark.createDataFrame(batches, "batch_id bigint, job_name string, started_at timestamp_ntz, written_at timestamp_ntz"),
    )
    want = [("a", 0, 1, t, False), ("b", 1, 1, t, False), ("c", 0, 1, t, False), ("d", 0, 0, None, True)]
    assert sorted(_rows(got)) == want
