"""Results follow the input files, and streams read every layout of a table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from tables import EDGE_LINES, EDGE_ORDERS, write_tables

from retainwise.plans import jobs
from retainwise.streaming import summary_stream, totals_stream

NAMES = ("shop_orders", "buyer_accounts", "order_lines")


def test_replaced_file_changes_decisions(spark, tmp_path):
    write_tables(str(tmp_path), EDGE_ORDERS, EDGE_LINES)
    before = jobs.budget_decisions(spark, str(tmp_path)).count(), jobs.reallocate_budget(spark, str(tmp_path)).count()
    assert all(before)
    write_tables(str(tmp_path), EDGE_ORDERS[:3], EDGE_LINES)
    after = jobs.budget_decisions(spark, str(tmp_path)).count(), jobs.reallocate_budget(spark, str(tmp_path)).count()
    assert after[0] < before[0] and after[1] < before[1]


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    for name in NAMES:
        table = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")
        os.makedirs(tmp_path / f"{name}.parquet")
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), tmp_path / f"{name}.parquet" / "part-0.parquet")
        pq.write_table(table.slice(half), tmp_path / f"{name}.parquet" / "part-1.parquet")
    for stream, batch in ((summary_stream.customer_summary_stream, jobs.customer_order_summary), (totals_stream.order_totals_stream, jobs.order_totals)):
        got, want = (sorted(map(str, f(spark, str(tmp_path)).collect())) for f in (stream, batch))
        assert got == want and got
