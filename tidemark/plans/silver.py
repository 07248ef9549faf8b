"""Silver: one clean, typed row per natural key of each raw table.

Each cleaner drops rows without a key, keeps the newest version of every key
(greatest cursor; among equal cursors the latest landing), then trims,
re-cases and casts. Casts are plain ANSI casts: a value that does not fit the
target type fails the job instead of turning into NULL, and decimals round
half up. The cleaners are pure DataFrame functions; the `*_job` functions
read the raw tables, publish the result in the lake's `silver` layer and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import TEXT_RULES
from tidemark.operators.dedup import latest_per_key
from tidemark.schemas import (
    RAW_CUSTOMERS,
    RAW_ORDER_ITEMS,
    RAW_ORDERS,
    RAW_PAYMENTS,
    RAW_PRODUCTS,
    STG_CUSTOMERS,
    STG_ORDER_ITEMS,
    STG_ORDERS,
    STG_PAYMENTS,
    STG_PRODUCTS,
)
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_table

# Among rows with the same cursor value, the one landed last wins.
LANDING_ORDER = ("_extracted_at", "_generation_id", "_raw_id")

SILVER_LAYER = "silver"


def standardize_text(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Apply a text rule ('trim', 'lower', 'upper' or 'title'; all trim
    spaces first) to each named column, keeping column order."""
    return df.withColumns({c: TEXT_RULES[rule](F.col(c)) for c, rule in rules.items()})


def conform_types(df: DataFrame, schema) -> DataFrame:
    """Select exactly the schema's columns, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_customers(raw: DataFrame) -> DataFrame:
    """Silver customers: newest row per id, names and phone trimmed, email lower, city title, country upper case."""
    latest = latest_per_key(raw, "customer_id", "updated_at", *LANDING_ORDER)
    texts = standardize_text(
        latest,
        {
            "first_name": "trim",
            "last_name": "trim",
            "phone": "trim",
            "email": "lower",
            "city": "title",
            "country": "upper",
        },
    )
    return conform_types(texts, STG_CUSTOMERS)


def clean_products(raw: DataFrame) -> DataFrame:
    """Silver products: newest row per id, name and brand trimmed, category title case, price in cents."""
    latest = latest_per_key(raw, "product_id", "updated_at", *LANDING_ORDER)
    texts = standardize_text(latest, {"product_name": "trim", "brand": "trim", "category": "title"})
    return conform_types(texts, STG_PRODUCTS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Silver orders: newest row per id, status trimmed and upper case, total in cents."""
    latest = latest_per_key(raw, "order_id", "updated_at", *LANDING_ORDER)
    return conform_types(standardize_text(latest, {"status": "upper"}), STG_ORDERS)


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per line id. Lines have no update time, so among the copies of
    a line the latest landing wins (a full refresh carries source edits)."""
    latest = latest_per_key(raw, "order_item_id", None, "_generation_id", *LANDING_ORDER)
    return conform_types(latest, STG_ORDER_ITEMS)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Silver payments: newest row per id, method and status trimmed and upper case, amount in cents."""
    latest = latest_per_key(raw, "payment_id", "updated_at", *LANDING_ORDER)
    texts = standardize_text(latest, {"payment_method": "upper", "payment_status": "upper"})
    return conform_types(texts, STG_PAYMENTS)


# Silver table name -> (raw table, cleaner).
SILVER_TABLES = {
    "stg_customers": (RAW_CUSTOMERS.name, clean_customers),
    "stg_products": (RAW_PRODUCTS.name, clean_products),
    "stg_orders": (RAW_ORDERS.name, clean_orders),
    "stg_order_items": (RAW_ORDER_ITEMS.name, clean_order_items),
    "stg_payments": (RAW_PAYMENTS.name, clean_payments),
}


def silver_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five Silver tables (lazy) from the raw tables keyed by name."""
    return {name: clean(raw[source]) for name, (source, clean) in SILVER_TABLES.items()}


def clean_table(spark: SparkSession, source_dir: str, silver_name: str) -> DataFrame:
    """One Silver table, lazily, from its landed raw table."""
    source, clean = SILVER_TABLES[silver_name]
    return clean(read_table(spark, source_dir, source))


def _publish(spark: SparkSession, source_dir: str, silver_name: str) -> DataFrame:
    return Lake.of(spark).publish(clean_table(spark, source_dir, silver_name), SILVER_LAYER, silver_name)


def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the Silver customers table and return it."""
    return _publish(spark, source_dir, "stg_customers")


def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the Silver products table and return it."""
    return _publish(spark, source_dir, "stg_products")


def silver_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the Silver orders table and return it."""
    return _publish(spark, source_dir, "stg_orders")


def silver_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the Silver order-lines table and return it."""
    return _publish(spark, source_dir, "stg_order_items")


def silver_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the Silver payments table and return it."""
    return _publish(spark, source_dir, "stg_payments")


# Reference SQL (DuckDB dialect) of each Silver table over the raw tables,
# registered as views under their names; the tests compare the cleaners
# with it. Ties in the cursor are broken the same way as `LANDING_ORDER`.


def _latest_sql(table: str, key: str, cursor: str | None) -> str:
    order = ([f"{cursor} DESC NULLS LAST"] if cursor else []) + [
        f"{c} DESC NULLS LAST" for c in (["_generation_id"] if cursor is None else []) + list(LANDING_ORDER)
    ]
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order)}) AS __rn "
        f"FROM {table} WHERE {key} IS NOT NULL) WHERE __rn = 1"
    )


def _title_sql(col: str) -> str:
    return f"array_to_string(list_transform(string_split(lower(trim({col})), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


STG_CUSTOMERS_SQL = f"""
SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
       lower(trim(email)) AS email, trim(phone) AS phone, {_title_sql('city')} AS city,
       upper(trim(country)) AS country, signup_date, updated_at
FROM ({_latest_sql('raw_customers', 'customer_id', 'updated_at')})
"""

STG_PRODUCTS_SQL = f"""
SELECT product_id, trim(product_name) AS product_name, {_title_sql('category')} AS category,
       trim(brand) AS brand, CAST(price AS DECIMAL(10,2)) AS price, in_stock, updated_at
FROM ({_latest_sql('raw_products', 'product_id', 'updated_at')})
"""

STG_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, upper(trim(status)) AS status,
       CAST(total_amount AS DECIMAL(12,2)) AS total_amount, updated_at
FROM ({_latest_sql('raw_orders', 'order_id', 'updated_at')})
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price
FROM ({_latest_sql('raw_order_items', 'order_item_id', None)})
"""

STG_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, upper(trim(payment_method)) AS payment_method,
       CAST(amount AS DECIMAL(12,2)) AS amount, upper(trim(payment_status)) AS payment_status,
       payment_date, updated_at
FROM ({_latest_sql('raw_payments', 'payment_id', 'updated_at')})
"""

SILVER_SQL = {
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_payments": STG_PAYMENTS_SQL,
}


def with_silver_sql(body: str, extra_ctes: str = "") -> str:
    """Prefix a query with every Silver table (and any `extra_ctes`) as
    named subqueries."""
    parts = [f"{name} AS ({sql})" for name, sql in SILVER_SQL.items()]
    if extra_ctes.strip():
        parts.append(extra_ctes.strip())
    return "WITH " + ",\n".join(parts) + "\n" + body
