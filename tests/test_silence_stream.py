"""The stream of silent customers: late and repeated orders, accounts that come later, and each batch's table."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from tables import write_tables
from retainwise.sources.raw import read_table
from retainwise.streaming import silence_stream as ss

D = dt.date


def test_late_orders_split_and_end_silences(spark, tmp_path):
    # Made-up orders of three people: (order, person, status, delivered day).
    batches = [
        [("a1", "A", "delivered", "2021-01-01"), ("b1", "B", "delivered", "2021-05-01"), ("b2", "B", "delivered", None)],
        [("a2", "A", "delivered", "2021-12-31"), ("c1", "C", "canceled", "2020-01-01")],
        [("a3", "A", "delivered", "2021-04-30"), ("b1", "B", "delivered", "2021-05-01"), ("b3", "B", "delivered", "2021-08-29")],
    ]
    want = [
        [],
        [("A", D(2021, 1, 1), D(2021, 12, 31), 364), ("B", D(2021, 5, 1), None, 244)],
        [("A", D(2021, 4, 30), D(2021, 12, 31), 245), ("B", D(2021, 8, 29), None, 124)],
    ]
    everything = [o for b in batches for o in b]
    write_tables(str(tmp_path), everything, [])
    accounts = read_table(spark, str(tmp_path), "buyer_accounts").distinct()
    os.makedirs(tmp_path / "parts")
    os.makedirs(tmp_path / "inbox")
    for i, orders in enumerate(batches):
        write_tables(str(tmp_path / "parts"), orders, [], f"-{i}")
        os.link(tmp_path / f"parts/shop_orders-{i}.parquet", tmp_path / f"inbox/shop_orders-{i}.parquet")
        ss.run_silence_stream(spark, f"{tmp_path}/inbox", f"{tmp_path}/table", f"{tmp_path}/checkpoint", accounts, compact_every=2)
        assert sorted(map(tuple, ss.current_silences(spark, f"{tmp_path}/table").collect()), key=str) == want[i]
