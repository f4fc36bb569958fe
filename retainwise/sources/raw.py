"""Typed scans of the raw marketplace tables.

Each table is read by column name and cast to its declared type, so extra
columns in the files are ignored and a file whose columns come in another
order still reads correctly. Only the columns a stage uses are selected
afterwards, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHOP_ORDERS_SCHEMA = (
    ("order_id", "string"),
    ("customer_id", "string"),
    ("order_status", "string"),
    ("order_purchase_timestamp", "timestamp_ntz"),
    ("order_approved_at", "timestamp_ntz"),
    ("order_delivered_carrier_date", "timestamp_ntz"),
    ("order_delivered_customer_date", "timestamp_ntz"),
    ("order_estimated_delivery_date", "timestamp_ntz"),
)

BUYER_ACCOUNTS_SCHEMA = (
    ("customer_id", "string"),
    ("customer_unique_id", "string"),
    ("customer_zip_code_prefix", "string"),
    ("customer_city", "string"),
    ("customer_state", "string"),
)

ORDER_LINES_SCHEMA = (
    ("order_id", "string"),
    ("order_item_id", "int"),
    ("product_id", "string"),
    ("seller_id", "string"),
    ("shipping_limit_date", "timestamp_ntz"),
    ("price", "decimal(12,2)"),
    ("freight_value", "decimal(12,2)"),
)

SCHEMAS = {
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "buyer_accounts": BUYER_ACCOUNTS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
}

# Tables that only some reports read; a decision run doesn't depend on them.
REPORT_SCHEMAS = {
    "products": (("product_id", "string"), ("product_category_name", "string")),
    "category_names": (("product_category_name", "string"), ("product_category_name_english", "string")),
    "stream_files": (
        ("file_id", "string"),
        ("job_name", "string"),
        ("arrived_at", "timestamp_ntz"),
        ("batch_id", "bigint"),
    ),
    "stream_batches": (
        ("batch_id", "bigint"),
        ("job_name", "string"),
        ("started_at", "timestamp_ntz"),
        ("written_at", "timestamp_ntz"),
    ),
}


def ddl(schema: tuple[tuple[str, str], ...]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in schema)


def cast_by_name(df: DataFrame, schema: tuple[tuple[str, str], ...]) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in schema])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read `<location>/<name>.parquet` with the declared schema of `name`."""
    return cast_by_name(spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet"), (SCHEMAS | REPORT_SCHEMAS)[name])


@dataclass(frozen=True)
class RawInputs:
    """The three raw tables a decision run reads."""

    orders: DataFrame
    accounts: DataFrame
    lines: DataFrame


def load_inputs(spark: SparkSession, location: str) -> RawInputs:
    """Scan shop_orders, buyer_accounts and order_lines under `location`."""
    return RawInputs(
        orders=read_table(spark, location, "shop_orders"),
        accounts=read_table(spark, location, "buyer_accounts"),
        lines=read_table(spark, location, "order_lines"),
    )
