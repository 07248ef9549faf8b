"""Gold: a star schema over the Silver tables.

Dimensions are type 1 (rebuilt, no history) and keyed by the MD5 surrogate
key of their natural id. The fact keeps one row per clean order line that has
a clean order. Its foreign keys are hashed from ids rather than looked up, so
building the fact joins only lines, orders and payments, all on `order_id`:
one hash partitioning on `order_id` serves both joins, and the payments side
is collapsed to one row per order before it joins, so the fact cannot fan
out however many payments an order has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key
from tidemark.plans import silver
from tidemark.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_raw, read_table

GOLD_LAYER = "gold"


def date_key(col) -> F.Column:
    """A date as the integer yyyyMMdd."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_of_key(col) -> F.Column:
    """Inverse of `date_key`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_date((c / 10000).cast("int"), ((c / 100) % 100).cast("int"), (c % 100).cast("int"))


def build_dim_customer(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension: hashed key, id, full name, email, city, country, signup date."""
    return stg_customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "email",
        "city",
        "country",
        "signup_date",
    ).select(*[F.col(f.name).cast(f.dataType) for f in DIM_CUSTOMER.fields])


def build_dim_product(stg_products: DataFrame) -> DataFrame:
    """Product dimension: hashed key, id, name, category, brand, price."""
    return stg_products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "category",
        "brand",
        "price",
    ).select(*[F.col(f.name).cast(f.dataType) for f in DIM_PRODUCT.fields])


def build_dim_date(stg_orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, both included.

    The bounds come from one global min/max (partially aggregated on every
    map task); the calendar is as long as the date range, not the data.
    """
    bounds = stg_orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in DIM_DATE.fields])


def collapse_payments(stg_payments: DataFrame) -> DataFrame:
    """One row per order: the greatest method and, separately, the greatest
    status in code-point order (so REFUNDED beats PENDING beats PAID)."""
    return stg_payments.groupBy("order_id").agg(
        F.max("payment_method").alias("payment_method"),
        F.max("payment_status").alias("payment_status"),
    )


def join_lines_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of lines to their orders: orphan lines and orders without
    lines both drop out."""
    return lines.alias("l").join(
        orders.select("order_id", "customer_id", "order_date").alias("o"),
        F.col("l.order_id") == F.col("o.order_id"),
        "inner",
    )


def join_payments(lines_with_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Left join of the collapsed payments: unpaid orders keep NULL method
    and status, and an order's many payments cannot multiply its lines."""
    pays = collapse_payments(stg_payments).alias("p")
    return lines_with_orders.join(pays, F.col("l.order_id") == F.col("p.order_id"), "left")


def build_fact_sales(stg_order_items: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Sales fact at order-line grain: clean lines with their clean order and collapsed payments."""
    joined = join_payments(join_lines_orders(stg_order_items, stg_orders), stg_payments)
    fact = joined.select(
        surrogate_key(F.col("l.order_item_id")).alias("sales_key"),
        F.col("l.order_id").alias("order_id"),
        F.col("l.order_item_id").alias("order_item_id"),
        surrogate_key(F.col("o.customer_id")).alias("customer_key"),
        surrogate_key(F.col("l.product_id")).alias("product_key"),
        date_key(F.col("o.order_date")).alias("date_key"),
        F.col("l.quantity").alias("quantity"),
        F.col("l.unit_price").alias("unit_price"),
        (F.col("l.quantity") * F.col("l.unit_price")).alias("line_amount"),
        F.col("p.payment_method").alias("payment_method"),
        F.col("p.payment_status").alias("payment_status"),
    )
    return fact.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SALES.fields])


def gold_tables(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All four Gold tables (lazy) from the Silver tables keyed by name."""
    return {
        "dim_customer": build_dim_customer(stg["stg_customers"]),
        "dim_product": build_dim_product(stg["stg_products"]),
        "dim_date": build_dim_date(stg["stg_orders"]),
        "fact_sales": build_fact_sales(stg["stg_order_items"], stg["stg_orders"], stg["stg_payments"]),
    }


# Builders from the landed tables, used by every report on the star schema.


def fact_sales_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, lazily, from the landed tables."""
    return build_fact_sales(
        silver.clean_table(spark, source_dir, "stg_order_items"),
        silver.clean_table(spark, source_dir, "stg_orders"),
        silver.clean_table(spark, source_dir, "stg_payments"),
    )


def dim_customer_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, lazily, from the landed tables."""
    return build_dim_customer(silver.clean_customers(read_table(spark, source_dir, "raw_customers")))


def dim_product_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension, lazily, from the landed tables."""
    return build_dim_product(silver.clean_products(read_table(spark, source_dir, "raw_products")))


def dim_date_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension, lazily, from the landed tables."""
    return build_dim_date(silver.clean_orders(read_table(spark, source_dir, "raw_orders")))


def dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension as a new snapshot replacing the last."""
    return Lake.of(spark).publish(dim_customer_from(spark, source_dir), GOLD_LAYER, "dim_customer")


def dim_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension as a new snapshot replacing the last."""
    return Lake.of(spark).publish(dim_product_from(spark, source_dir), GOLD_LAYER, "dim_product")


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the date dimension."""
    return Lake.of(spark).publish(dim_date_from(spark, source_dir), GOLD_LAYER, "dim_date")


def fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales fact."""
    return Lake.of(spark).publish(fact_sales_from(spark, source_dir), GOLD_LAYER, "fact_sales")


def star_from_lake(lake: Lake) -> dict[str, DataFrame]:
    """The published Silver and Gold tables (newest committed snapshots), for
    reports that should read what the pipeline wrote instead of rebuilding
    it. Tables never published are left out."""
    out = {}
    for layer, names in (
        (silver.SILVER_LAYER, list(silver.SILVER_TABLES)),
        (GOLD_LAYER, ["dim_customer", "dim_product", "dim_date", "fact_sales"]),
    ):
        for name in names:
            df = lake.current(layer, name)
            if df is not None:
                out[name] = df
    return out


def star_from(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Silver and Gold tables, lazily, from the landed tables."""
    stg = silver.silver_tables(read_raw(spark, source_dir))
    return {**stg, **gold_tables(stg)}


# Reference SQL (DuckDB dialect) of the Gold tables over the raw tables.

NULL_KEY_SQL = "'_dbt_utils_surrogate_key_null_'"


def _key_sql(col: str) -> str:
    return f"md5(coalesce(CAST({col} AS VARCHAR), {NULL_KEY_SQL}))"


DIM_CUSTOMER_BODY = f"""
SELECT {_key_sql('customer_id')} AS customer_key, customer_id,
       concat_ws(' ', first_name, last_name) AS full_name, email, city, country, signup_date
FROM stg_customers
"""

DIM_PRODUCT_BODY = f"""
SELECT {_key_sql('product_id')} AS product_key, product_id, product_name, category, brand, price
FROM stg_products
"""

DIM_DATE_BODY = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM stg_orders
      HAVING count(*) > 0)
"""

FACT_SALES_BODY = f"""
SELECT {_key_sql('l.order_item_id')} AS sales_key, l.order_id, l.order_item_id,
       {_key_sql('o.customer_id')} AS customer_key, {_key_sql('l.product_id')} AS product_key,
       CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key,
       l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(21,2)) AS line_amount,
       p.payment_method, p.payment_status
FROM stg_order_items l
JOIN stg_orders o ON l.order_id = o.order_id
LEFT JOIN (SELECT order_id, max(payment_method) AS payment_method, max(payment_status) AS payment_status
           FROM stg_payments GROUP BY order_id) p ON l.order_id = p.order_id
"""


def with_star_sql(body: str, extra_ctes: str = "") -> str:
    """Prefix a query with the Silver tables, the Gold tables and any
    `extra_ctes`."""
    from tidemark.plans.silver import SILVER_SQL

    parts = [f"{n} AS ({s})" for n, s in SILVER_SQL.items()]
    parts += [
        f"dim_customer AS ({DIM_CUSTOMER_BODY})",
        f"dim_product AS ({DIM_PRODUCT_BODY})",
        f"dim_date AS ({DIM_DATE_BODY})",
        f"fact_sales AS ({FACT_SALES_BODY})",
    ]
    if extra_ctes.strip():
        parts.append(extra_ctes.strip())
    return "WITH " + ",\n".join(parts) + "\n" + body


DIM_CUSTOMER_SQL = with_star_sql("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_star_sql("SELECT * FROM dim_product")
DIM_DATE_SQL = with_star_sql("SELECT * FROM dim_date")
FACT_SALES_SQL = with_star_sql("SELECT * FROM fact_sales")
