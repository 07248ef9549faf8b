"""Small raw tables built in the tests, in the landed raw layout."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from tidemark.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PAYMENTS, RAW_PRODUCTS

T0 = dt.datetime(2025, 1, 1)


def load(sync: int, minute: int = 0, generation: int = 1):
    """Load columns of a row landed by sync number `sync`."""
    return (
        str(uuid.UUID(int=sync * 1_000_000 + minute)),
        T0 + dt.timedelta(days=7 * sync, minutes=minute),
        f'{{"changes":[],"sync_id":{sync}}}',
        generation,
    )


def ts(day: int, hour: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=day, hours=hour)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0000000001"))


def raw_orders(spark, rows):
    """rows: (order_id, customer_id, order_date, status, total, updated_at, sync, minute)."""
    data = [
        (o, c, d, s, money(t), u, *load(sy, mi)) for o, c, d, s, t, u, sy, mi in rows
    ]
    return spark.createDataFrame(data, RAW_ORDERS.schema)


def raw_items(spark, rows):
    """rows: (order_item_id, order_id, product_id, quantity, unit_price, sync, minute, generation)."""
    data = [(i, o, p, q, money(u), *load(sy, mi, g)) for i, o, p, q, u, sy, mi, g in rows]
    return spark.createDataFrame(data, RAW_ORDER_ITEMS.schema)


def clean_world(spark):
    """A small consistent raw layer: every key unique, every reference valid."""
    customers = spark.createDataFrame(
        [
            (1, "Ann", "Lee", "ann@example.com", "555-1", "oslo", "no", dt.date(2024, 1, 1), ts(0), *load(1, 1)),
            (2, "Bo", "Kim", "bo@example.com", None, "lima", "pe", dt.date(2024, 2, 1), ts(0), *load(1, 2)),
        ],
        RAW_CUSTOMERS.schema,
    )
    products = spark.createDataFrame(
        [
            (10, "Lamp", "lighting", "Lux", money(20), True, ts(0), *load(1, 3)),
            (11, "Mat", "fitness", "Fit", money(5.5), True, ts(0), *load(1, 4)),
        ],
        RAW_PRODUCTS.schema,
    )
    orders = raw_orders(
        spark,
        [
            (100, 1, dt.date(2025, 1, 2), "completed", 45.5, ts(1), 1, 5),
            (101, 2, dt.date(2025, 1, 4), "pending", 20, ts(3), 1, 6),
        ],
    )
    items = raw_items(
        spark,
        [
            (1000, 100, 10, 2, 20, 1, 7, 1),
            (1001, 100, 11, 1, 5.5, 1, 8, 1),
            (1002, 101, 10, 1, 20, 1, 9, 1),
        ],
    )
    payments = spark.createDataFrame(
        [
            (500, 100, "card", money(45.5), "paid", dt.date(2025, 1, 2), ts(1), *load(1, 10)),
            (501, 101, "cash", money(20), "pending", None, ts(3), *load(1, 11)),
        ],
        RAW_PAYMENTS.schema,
    )
    return {
        "raw_customers": customers,
        "raw_products": products,
        "raw_orders": orders,
        "raw_order_items": items,
        "raw_payments": payments,
    }
