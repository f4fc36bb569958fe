"""A person holding a third of all orders, with ranges small enough to split it.

The tables are the sf0.01 set with a third of the accounts handed to one
made-up reseller (plus exact copies of some of its order and line rows), so
that person's history is far larger than any other. The range size is set
low, so every running total spans many ranges and the reseller spans several
of them. Each job must still equal its SQL.
"""

from __future__ import annotations

import pytest
from compare import duckdb_over

from retainwise.operators.ranking import ROWS_PER_RANGE_CONF

# Made-up person id for the test.
RESELLER = "reseller-made-up-for-test"

JOBS = (
    "customer_order_summary",
    "order_spine",
    "next_order_value",
    "avg_next_order_value",
    "anchors",
    "anchor_features",
    "expected_value",
    "best_offers",
    "allocate_budget",
    "budget_decisions",
    "budget_curve",
    "budget_landscape",
    "budget_sweep",
    "lift_sensitivity",
    "allocation_checks",
    "top_unselected",
    "customer_summary_stream",
    "order_totals_stream",
    "input_validation",
)


@pytest.fixture(scope="module")
def hot_tables(data_dir, tmp_path_factory) -> str:
    source = f"{data_dir}/sf0.01"
    folder = str(tmp_path_factory.mktemp("hot"))
    con = duckdb_over(source)
    con.execute(
        f"""
        CREATE TABLE accounts AS
        SELECT customer_id,
               CASE WHEN row_number() OVER (ORDER BY customer_id) * 3 <= count(*) OVER ()
                    THEN '{RESELLER}' ELSE customer_unique_id END AS customer_unique_id,
               * EXCLUDE (customer_id, customer_unique_id)
        FROM buyer_accounts
        """
    )
    hot_orders = "SELECT o.* FROM shop_orders o JOIN accounts a USING (customer_id) " \
        f"WHERE a.customer_unique_id = '{RESELLER}' ORDER BY o.order_id LIMIT 300"
    con.execute(f"COPY (SELECT * FROM shop_orders UNION ALL ({hot_orders})) TO '{folder}/shop_orders.parquet' (FORMAT parquet)")
    con.execute(f"COPY accounts TO '{folder}/buyer_accounts.parquet' (FORMAT parquet)")
    con.execute(
        f"""
        COPY (
            SELECT * FROM order_lines
            UNION ALL
            SELECT l.* FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM ({hot_orders}))
        ) TO '{folder}/order_lines.parquet' (FORMAT parquet)
        """
    )
    return folder


@pytest.fixture(scope="module")
def small_ranges(spark):
    before = spark.conf.get(ROWS_PER_RANGE_CONF, None)
    spark.conf.set(ROWS_PER_RANGE_CONF, "150")
    yield
    if before is None:
        spark.conf.unset(ROWS_PER_RANGE_CONF)
    else:
        spark.conf.set(ROWS_PER_RANGE_CONF, before)


def test_reseller_holds_a_third_of_the_orders(hot_tables):
    share = duckdb_over(hot_tables).execute(
        f"""
        SELECT avg(CASE WHEN a.customer_unique_id = '{RESELLER}' THEN 1.0 ELSE 0.0 END)
        FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered') o
        JOIN buyer_accounts a USING (customer_id)
        """
    ).fetchone()[0]
    assert 0.3 < share < 0.37
