"""Counts of the dirty situations in the raw inputs that a decision run tolerates.

Counts that read the same input come from one aggregate over it: one pass
over the raw orders, one over the distinct orders, one over the raw lines,
one over the accounts. Only the counts that need their own shuffle (repeated
ids, distinct lines, and the three anti-joins) are separate. Every aggregate
has one row, and the result is their counts unpivoted into a
(table_name, check_name, n) table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainwise.config import DecisionParams


def _rows(df: DataFrame, table: str, counts: dict[str, Column]) -> DataFrame:
    """One aggregate over `df` computing every count in `counts`, unpivoted to one row per count."""
    named = df.agg(*[c.cast("long").alias(name) for name, c in counts.items()])
    pairs = F.array(
        *[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), F.col(name).alias("n")) for name in counts]
    )
    return named.select(F.inline(pairs))


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return _rows(df, table, {check: F.count(F.lit(1))})


def input_validation(orders: DataFrame, accounts: DataFrame, lines: DataFrame, params: DecisionParams) -> DataFrame:
    status = F.col("order_status")
    delivered_status = status == params.status
    distinct_orders = orders.distinct()
    delivered = distinct_orders.where(delivered_status)
    # One scalar subquery (a struct of three counts) over the distinct orders.
    distinct_order_rows = distinct_orders.agg(
        F.struct(
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_if(delivered_status & F.col("order_delivered_customer_date").isNull()).alias("delivered_without_date"),
            F.count_if((F.lower(F.trim(status)) == params.status) & ~delivered_status).alias("status_variants"),
        )
    ).scalar()
    raw_orders = orders.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        distinct_order_rows["n_distinct"].alias("n_distinct"),
        distinct_order_rows["delivered_without_date"].alias("delivered_without_date"),
        distinct_order_rows["status_variants"].alias("status_variants"),
    )
    order_counts = raw_orders.select(
        F.inline(
            F.array(
                F.struct(F.lit("rows").alias("check_name"), F.col("rows").alias("n")),
                F.struct(F.lit("repeated_rows").alias("check_name"), (F.col("rows") - F.col("n_distinct")).alias("n")),
                F.struct(F.lit("delivered_without_date").alias("check_name"), F.col("delivered_without_date").alias("n")),
                F.struct(F.lit("status_variants").alias("check_name"), F.col("status_variants").alias("n")),
            )
        )
    ).select(F.lit("shop_orders").alias("table_name"), "check_name", F.col("n").cast("long").alias("n"))
    distinct_lines = lines.distinct().agg(F.count(F.lit(1))).scalar()
    freight = F.col("freight_value")
    raw_lines = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(freight.isNull()).alias("null_freight"),
        F.count_if(freight < 0).alias("negative_freight"),
        F.count_if(freight == 0).alias("zero_freight"),
    ).select("*", distinct_lines.alias("n_distinct"))
    line_counts = raw_lines.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.col(c).alias("n"))
                    for c in ("rows", "null_freight", "negative_freight", "zero_freight")
                ],
                F.struct(F.lit("repeated_rows").alias("check_name"), (F.col("rows") - F.col("n_distinct")).alias("n")),
            )
        )
    ).select(F.lit("order_lines").alias("table_name"), "check_name", F.col("n").cast("long").alias("n"))
    parts = [
        order_counts,
        _count(distinct_orders.groupBy("order_id").count().where(F.col("count") > 1), "shop_orders", "conflicting_ids"),
        _count(delivered.join(accounts.select("customer_id"), "customer_id", "left_anti"), "shop_orders", "delivered_without_account"),
        _count(delivered.join(lines.select("order_id"), "order_id", "left_anti"), "shop_orders", "delivered_without_lines"),
        _count(accounts, "buyer_accounts", "rows"),
        _count(accounts.groupBy("customer_id").count().where(F.col("count") > 1), "buyer_accounts", "repeated_customer_ids"),
        line_counts,
        _count(lines.join(orders.select("order_id"), "order_id", "left_anti"), "order_lines", "orphan_lines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
