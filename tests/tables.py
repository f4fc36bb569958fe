"""Small raw tables built by tests, written as single Parquet files like the real inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

ORDERS = pa.schema(
    [
        ("order_id", pa.string()),
        ("customer_id", pa.string()),
        ("order_status", pa.string()),
        ("order_purchase_timestamp", pa.timestamp("us")),
        ("order_approved_at", pa.timestamp("us")),
        ("order_delivered_carrier_date", pa.timestamp("us")),
        ("order_delivered_customer_date", pa.timestamp("us")),
        ("order_estimated_delivery_date", pa.timestamp("us")),
    ]
)
ACCOUNTS = pa.schema(
    [
        ("customer_id", pa.string()),
        ("customer_unique_id", pa.string()),
        ("customer_zip_code_prefix", pa.string()),
        ("customer_city", pa.string()),
        ("customer_state", pa.string()),
    ]
)
LINES = pa.schema(
    [
        ("order_id", pa.string()),
        ("order_item_id", pa.int32()),
        ("product_id", pa.string()),
        ("seller_id", pa.string()),
        ("shipping_limit_date", pa.timestamp("us")),
        ("price", pa.decimal128(12, 2)),
        ("freight_value", pa.decimal128(12, 2)),
    ]
)


def _ts(day: str | None) -> dt.datetime | None:
    return None if day is None else dt.datetime.fromisoformat(day).replace(hour=12)


def _money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def write_tables(folder: str, orders: list[tuple], lines: list[tuple], name_suffix: str = "") -> None:
    """Write shop_orders, buyer_accounts and order_lines under `folder`.

    `orders` rows are (order_id, person, status, delivered day or None); every
    order gets its own account. `lines` rows are (order_id, price, freight).
    """
    order_rows = {
        "order_id": [o[0] for o in orders],
        "customer_id": [f"acct-{o[0]}" for o in orders],
        "order_status": [o[2] for o in orders],
        "order_purchase_timestamp": [_ts("2017-12-01") for _ in orders],
        "order_approved_at": [_ts("2017-12-01") for _ in orders],
        "order_delivered_carrier_date": [_ts(o[3]) for o in orders],
        "order_delivered_customer_date": [_ts(o[3]) for o in orders],
        "order_estimated_delivery_date": [_ts("2019-01-31") for _ in orders],
    }
    pq.write_table(pa.table(order_rows, schema=ORDERS), f"{folder}/shop_orders{name_suffix}.parquet")
    accounts = {
        "customer_id": [f"acct-{o[0]}" for o in orders],
        "customer_unique_id": [o[1] for o in orders],
        "customer_zip_code_prefix": ["01000" for _ in orders],
        "customer_city": ["town" for _ in orders],
        "customer_state": ["XX" for _ in orders],
    }
    pq.write_table(pa.table(accounts, schema=ACCOUNTS), f"{folder}/buyer_accounts{name_suffix}.parquet")
    line_rows = {
        "order_id": [line[0] for line in lines],
        "order_item_id": list(range(1, len(lines) + 1)),
        "product_id": ["p" for _ in lines],
        "seller_id": ["s" for _ in lines],
        "shipping_limit_date": [_ts("2017-12-02") for _ in lines],
        "price": [_money(line[1]) for line in lines],
        "freight_value": [_money(line[2]) for line in lines],
    }
    pq.write_table(pa.table(line_rows, schema=LINES), f"{folder}/order_lines{name_suffix}.parquet")


# Seventeen orders of nine people, made up for the tests, covering the boundary cases of the decision:
# (order, person, status, delivered day).
EDGE_ORDERS = [
    ("o01", "A", "delivered", "2018-01-01"),  # two items; mean freight exactly 10
    ("o02", "A", "delivered", "2018-03-02"),  # day 60 after the anchor counts
    ("o03", "B", "delivered", "2018-01-01"),  # zero freight: a free offer
    ("o04", "B", "delivered", "2018-03-03"),  # day 61 does not count
    ("o05", "C", "delivered", "2018-02-01"),  # same-day pair
    ("o06", "C", "delivered", "2018-02-01"),  # mean freight 30.5 falls in 31-50
    ("o07", "D", "delivered", "2018-01-15"),  # one dated order: no anchor
    ("o08", "D", "delivered", None),  # undated second order sorts last
    ("o09", "E", "delivered", "2018-01-20"),  # repeat buyer with one spine row
    ("o10", "E", "delivered", "2018-02-20"),  # no items
    ("o11", "F", "delivered", "2018-11-02"),  # one day too recent to anchor
    ("o12", "F", "delivered", "2018-12-31"),  # latest delivery in the data
    ("o13", "G", "canceled", "2018-05-01"),  # filtered out
    ("o14", "H", "delivered", "2018-09-02"),  # recency 120: not churned
    ("o15", "I", "delivered", "2018-10-01"),  # own history sets the value
    ("o16", "I", "delivered", "2018-11-01"),  # anchor exactly on the cut-off
    ("o17", "I", "delivered", "2018-11-11"),  # after the anchor: not a feature
]
EDGE_LINES = [
    ("o01", 60, 4),
    ("o01", 40, 6),
    ("o02", 200, 20),
    ("o03", 50, 0),
    ("o04", 100, 5),
    ("o05", 1000, 30),
    ("o06", 1400, 31),
    ("o07", 80, 8),
    ("o08", 300, 12),
    ("o09", 90, 9),
    ("o11", 70, 7),
    ("o12", 100, 10),
    ("o13", 500, 50),
    ("o14", 30, None),
    ("o15", 2000, 100),
    ("o16", 2100, 120),
    ("o17", 10, 1),
]
