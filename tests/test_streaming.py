"""Streaming jobs: several batches, stops and restarts, copies and late rows give the batch result."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from compare import diff_rows

from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS
from retainwise.operators import history as hi
from retainwise.sources.raw import read_table
from retainwise.streaming import changelog as cl
from retainwise.streaming import summary_stream as ss
from retainwise.streaming import totals_stream as ts


def _split_into(table_path: str, folder: str, stem: str, parts: int, shuffle_seed: int | None = None) -> list[str]:
    """Cut one Parquet file into `parts` files; optionally out of row order."""
    table = pq.read_table(table_path)
    if shuffle_seed is not None:
        order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
        table = table.take(order)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/{stem}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _batch_summary(spark, location):
    orders = read_table(spark, location, "shop_orders")
    accounts = read_table(spark, location, "buyer_accounts")
    return hi.customer_order_summary(hi.orders_with_person(hi.delivered_keys(orders, DEFAULT_PARAMS), accounts))


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path)


def test_summary_stream_with_restarts_copies_and_late_rows(spark, data_dir, landing):
    source = f"{data_dir}/sf0.001"
    os.makedirs(f"{landing}/staging")
    os.makedirs(f"{landing}/inbox")
    # Rows out of time order, cut into four files; the first file is sent twice (copies).
    files = _split_into(f"{source}/shop_orders.parquet", f"{landing}/staging", "shop_orders", 4, shuffle_seed=5)
    accounts = read_table(spark, source, "buyer_accounts")
    table, checkpoint = f"{landing}/table", f"{landing}/checkpoint"

    def deliver(path, name):
        os.link(path, f"{landing}/inbox/{name}")

    deliver(files[0], "shop_orders-a.parquet")
    deliver(files[1], "shop_orders-b.parquet")
    ss.run_summary_stream(spark, f"{landing}/inbox", table, checkpoint, accounts, max_files=1)
    first = ss.current_summary(spark, table).count()
    assert first > 0
    # A stop, then more files including a copy of the first one.
    deliver(files[2], "shop_orders-c.parquet")
    deliver(files[0], "shop_orders-d.parquet")
    deliver(files[3], "shop_orders-e.parquet")
    ss.run_summary_stream(spark, f"{landing}/inbox", table, checkpoint, accounts, max_files=2)
    # A restart with nothing new changes nothing.
    ss.run_summary_stream(spark, f"{landing}/inbox", table, checkpoint, accounts)
    got = ss.current_summary(spark, table)
    want = _batch_summary(spark, source)
    assert got.columns == want.columns
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    assert spark.read.parquet(table).select("batch_id").distinct().count() >= 3


def test_persons_are_written_after_each_batch(spark, data_dir, landing):
    source = f"{data_dir}/sf0.001"
    os.makedirs(f"{landing}/staging")
    os.makedirs(f"{landing}/inbox")
    files = _split_into(f"{source}/shop_orders.parquet", f"{landing}/staging", "shop_orders", 3, shuffle_seed=3)
    every = read_table(spark, source, "buyer_accounts")
    # A third of the accounts arrive after the first two batches.
    early = every.where(F.pmod(F.xxhash64("customer_id"), F.lit(3)) != 0)
    table, checkpoint = f"{landing}/table", f"{landing}/checkpoint"
    for i, (path, accounts) in enumerate(zip(files, (early, early, every))):
        os.link(path, f"{landing}/inbox/shop_orders-{i}.parquet")
        ss.run_summary_stream(spark, f"{landing}/inbox", table, checkpoint, accounts)
        orders = read_table_like(spark.read.parquet(f"{landing}/inbox/*.parquet"), read_table(spark, source, "shop_orders"))
        want = hi.customer_order_summary(hi.orders_with_person(hi.delivered_keys(orders, DEFAULT_PARAMS), accounts))
        got = ss.current_summary(spark, table)
        assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_totals_stream_counts_repeated_lines(spark, data_dir, landing):
    source = f"{data_dir}/sf0.001"
    os.makedirs(f"{landing}/staging")
    os.makedirs(f"{landing}/inbox")
    files = _split_into(f"{source}/order_lines.parquet", f"{landing}/staging", "order_lines", 3)
    table, checkpoint = f"{landing}/table", f"{landing}/checkpoint"
    os.link(files[0], f"{landing}/inbox/order_lines-a.parquet")
    ts.run_totals_stream(spark, f"{landing}/inbox", table, checkpoint, max_files=1)
    os.link(files[1], f"{landing}/inbox/order_lines-b.parquet")
    os.link(files[2], f"{landing}/inbox/order_lines-c.parquet")
    # The same lines sent again are counted again, as in the batch totals over both copies.
    os.link(files[2], f"{landing}/inbox/order_lines-d.parquet")
    ts.run_totals_stream(spark, f"{landing}/inbox", table, checkpoint, max_files=1)
    got = ts.current_totals(spark, table)
    lines = read_table(spark, source, "order_lines")
    again = spark.read.parquet(files[2]).select(*lines.columns)
    want = hi.order_totals(lines.unionByName(read_table_like(again, lines)))
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def read_table_like(df, like):
    return df.select(*[F.col(f.name).cast(f.dataType) for f in like.schema.fields])


def test_empty_stream_gives_empty_table(spark, landing):
    os.makedirs(f"{landing}/inbox")
    ts.run_totals_stream(spark, f"{landing}/inbox", f"{landing}/table", f"{landing}/cp")
    out = ts.current_totals(spark, f"{landing}/table")
    assert out.count() == 0
    assert out.columns == ["order_id", "order_value", "order_freight"]


def test_snapshots_keep_the_current_table_and_prune_old_batches(spark, data_dir, landing):
    source = f"{data_dir}/sf0.001"
    os.makedirs(f"{landing}/staging")
    os.makedirs(f"{landing}/inbox")
    files = _split_into(f"{source}/shop_orders.parquet", f"{landing}/staging", "shop_orders", 5, shuffle_seed=9)
    accounts = read_table(spark, source, "buyer_accounts")
    table, checkpoint = f"{landing}/table", f"{landing}/checkpoint"
    for i, path in enumerate(files[:3]):
        os.link(path, f"{landing}/inbox/shop_orders-{i}.parquet")
    # One file per batch, a snapshot after every second batch.
    ss.run_summary_stream(spark, f"{landing}/inbox", table, checkpoint, accounts, max_files=1, compact_every=2)
    first = cl.latest_snapshot(spark, table)
    assert first is not None and first[0] == 2
    for i, path in enumerate(files[3:], start=3):
        os.link(path, f"{landing}/inbox/shop_orders-{i}.parquet")
    ss.run_summary_stream(spark, f"{landing}/inbox", table, checkpoint, accounts, max_files=1, compact_every=2)
    assert cl.latest_snapshot(spark, table)[0] == 4
    got = ss.current_summary(spark, table)
    want = _batch_summary(spark, source)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    # The per-account table read from the snapshot equals the one read from every batch.
    snapped = ss.current_accounts(spark, table)
    everything = cl.latest_rows(spark, table, ("customer_id",), ss.ACCOUNT_COLUMNS, ss.ACCOUNT_SCHEMA, use_snapshots=False)

    def rows(df):
        return [tuple(r)[:-1] + (tuple(sorted(r["months"])),) for r in df.collect()]

    assert sorted(rows(snapped), key=str) == sorted(rows(everything), key=str)
    plan = snapped._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "PartitionFilters: [isnotnull(batch_id" in plan.replace("\n", " ")


def test_a_replayed_batch_attempt_changes_nothing(spark, landing):
    table = f"{landing}/table"
    write = cl.append_batch(table)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    write(first, 0)
    second = spark.createDataFrame([("a", 5)], "k string, v bigint")
    write(second, 1)
    # Batch 1 written again, as after a failure between the write and the commit.
    write(second, 1)
    got = cl.latest_rows(spark, table, ("k",), ("k", "v"), "k string, v bigint")
    assert sorted(tuple(r) for r in got.collect()) == [("a", 5), ("b", 2)]
