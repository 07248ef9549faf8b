"""Declared schemas of the raw (Bronze), Silver and Gold tables.

Every reader passes a schema instead of inferring one, and every Silver and
Gold builder casts to the types here, so a drifting source cannot silently
change a downstream type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Load columns the sync appends to every raw row.
LOAD_COLUMNS = ("_raw_id", "_extracted_at", "_meta", "_generation_id")

LOAD_FIELDS = [
    T.StructField("_raw_id", T.StringType()),
    T.StructField("_extracted_at", T.TimestampType()),
    T.StructField("_meta", T.StringType()),
    T.StructField("_generation_id", T.LongType()),
]

MONEY_RAW = T.DecimalType(38, 10)


@dataclass(frozen=True)
class RawTable:
    """A raw table as the sync lands it: source columns plus load columns."""

    name: str
    key: str
    cursor: str
    source: T.StructType

    @property
    def schema(self) -> T.StructType:
        return T.StructType(list(self.source.fields) + LOAD_FIELDS)

    @property
    def source_columns(self) -> list[str]:
        return [f.name for f in self.source.fields]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


RAW_CUSTOMERS = RawTable(
    "raw_customers",
    key="customer_id",
    cursor="updated_at",
    source=_struct(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("signup_date", T.DateType()),
        ("updated_at", T.TimestampType()),
    ),
)

RAW_PRODUCTS = RawTable(
    "raw_products",
    key="product_id",
    cursor="updated_at",
    source=_struct(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("brand", T.StringType()),
        ("price", MONEY_RAW),
        ("in_stock", T.BooleanType()),
        ("updated_at", T.TimestampType()),
    ),
)

RAW_ORDERS = RawTable(
    "raw_orders",
    key="order_id",
    cursor="updated_at",
    source=_struct(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        ("total_amount", MONEY_RAW),
        ("updated_at", T.TimestampType()),
    ),
)

# Order lines have no update time: the sync cursor is the rising line id.
RAW_ORDER_ITEMS = RawTable(
    "raw_order_items",
    key="order_item_id",
    cursor="order_item_id",
    source=_struct(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.LongType()),
        ("unit_price", MONEY_RAW),
    ),
)

RAW_PAYMENTS = RawTable(
    "raw_payments",
    key="payment_id",
    cursor="updated_at",
    source=_struct(
        ("payment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("payment_method", T.StringType()),
        ("amount", MONEY_RAW),
        ("payment_status", T.StringType()),
        ("payment_date", T.DateType()),
        ("updated_at", T.TimestampType()),
    ),
)

RAW_TABLES: dict[str, RawTable] = {
    t.name: t for t in (RAW_CUSTOMERS, RAW_PRODUCTS, RAW_ORDERS, RAW_ORDER_ITEMS, RAW_PAYMENTS)
}

PRODUCT_FEED = _struct(
    ("response_id", T.LongType()),
    ("fetched_at", T.TimestampType()),
    ("request_url", T.StringType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
)

CUSTOMER_CSV = _struct(
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)

ORDER_ITEM_EDITS = _struct(
    ("change_id", T.LongType()),
    ("changed_at", T.TimestampType()),
    ("deleted", T.BooleanType()),
    *[(f.name, f.dataType) for f in RAW_ORDER_ITEMS.source.fields],
)

CUSTOMER_LOCATIONS = _struct(
    ("location_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("located_at", T.TimestampType()),
)

DEPOTS = _struct(
    ("depot_id", T.LongType()),
    ("depot_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
)

OTHER_TABLES: dict[str, T.StructType] = {
    "product_feed": PRODUCT_FEED,
    "customer_csv": CUSTOMER_CSV,
    "order_item_edits": ORDER_ITEM_EDITS,
    "customer_locations": CUSTOMER_LOCATIONS,
    "depots": DEPOTS,
}

# Silver tables, in the column order the clean layer publishes.
STG_CUSTOMERS = _struct(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("signup_date", T.DateType()),
    ("updated_at", T.TimestampType()),
)

STG_PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DecimalType(10, 2)),
    ("in_stock", T.BooleanType()),
    ("updated_at", T.TimestampType()),
)

STG_ORDERS = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("status", T.StringType()),
    ("total_amount", T.DecimalType(12, 2)),
    ("updated_at", T.TimestampType()),
)

STG_ORDER_ITEMS = _struct(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DecimalType(10, 2)),
)

STG_PAYMENTS = _struct(
    ("payment_id", T.LongType()),
    ("order_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("amount", T.DecimalType(12, 2)),
    ("payment_status", T.StringType()),
    ("payment_date", T.DateType()),
    ("updated_at", T.TimestampType()),
)

DIM_CUSTOMER = _struct(
    ("customer_key", T.StringType()),
    ("customer_id", T.LongType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("signup_date", T.DateType()),
)

EVENTS = _struct(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
)

DIM_PRODUCT = _struct(
    ("product_key", T.StringType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DecimalType(10, 2)),
)

DIM_DATE = _struct(
    ("date_key", T.IntegerType()),
    ("date", T.DateType()),
    ("day", T.IntegerType()),
    ("month", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("year", T.IntegerType()),
)

FACT_SALES = _struct(
    ("sales_key", T.StringType()),
    ("order_id", T.LongType()),
    ("order_item_id", T.LongType()),
    ("customer_key", T.StringType()),
    ("product_key", T.StringType()),
    ("date_key", T.IntegerType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DecimalType(10, 2)),
    ("line_amount", T.DecimalType(21, 2)),
    ("payment_method", T.StringType()),
    ("payment_status", T.StringType()),
)
