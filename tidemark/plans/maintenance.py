"""Set-based updates of the order tables: reprice lines from the catalog,
roll order totals up from their lines, derive the payment each order should
have, and correct landed lines from the source's edit log. Each is a join plus
a projection; nothing updates in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.skew import salted_join
from tidemark.plans import silver
from tidemark.schemas import STG_ORDER_ITEMS
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_table

# Payment methods assigned by `method_index`, in index order.
PAYMENT_METHOD_CODES = ("card", "paypal", "bank_transfer", "cash")


def reprice_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line's unit price becomes its product's current price; lines with
    no product, an unknown product or a product without a price keep theirs.

    The catalog side is one row per product, so the join cannot fan out. The
    lines are salted, so a product with a third of them is spread over tasks.
    """
    catalog = products.select("product_id", F.col("price").alias("__price"))
    joined = salted_join(lines, catalog, "product_id", "left")
    return joined.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.coalesce(F.col("__price"), F.col("unit_price")).cast(lines.schema["unit_price"].dataType).alias("unit_price"),
    )


def rollup_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total becomes the sum of quantity x unit price over its
    lines (aggregated per order before the join); orders without lines keep
    their total. A sum that does not fit the total's type fails the job."""
    totals = lines.groupBy(F.col("order_id").alias("__oid")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("__total")
    )
    joined = orders.join(totals, orders["order_id"] == totals["__oid"], "left")
    total_type = orders.schema["total_amount"].dataType
    return joined.select(
        *[
            F.coalesce(F.col("__total"), F.col("total_amount")).cast(total_type).alias(c) if c == "total_amount" else F.col(c)
            for c in orders.columns
        ]
    )


def derive_payments(orders: DataFrame) -> DataFrame:
    """One expected payment per order for its total. Needs `method` and
    `delay_days` columns on the orders: completed orders are 'paid', pending
    ones 'pending', anything else (NULL included) 'refunded'; the payment
    date is the order date plus the delay."""
    status = F.col("status")
    return orders.select(
        F.col("order_id").alias("payment_id"),
        "order_id",
        F.col("method").alias("payment_method"),
        F.col("total_amount").alias("amount"),
        F.when(status == "COMPLETED", F.lit("paid")).when(status == "PENDING", F.lit("pending")).otherwise(F.lit("refunded")).alias("payment_status"),
        F.date_add(F.col("order_date"), F.col("delay_days").cast("int")).alias("payment_date"),
    )


def apply_order_item_edits(raw_order_items: DataFrame, edits: DataFrame) -> DataFrame:
    """Order lines as the source holds them now: each line takes all its values
    from its last edit, or from its last landed row if it was never edited;
    lines whose last edit is a removal are gone. `edited_at` is the time of the
    last edit. Applying the log again changes nothing."""
    landed = latest_per_key(raw_order_items, "order_item_id", None, "_extracted_at", "_raw_id").alias("landed")
    last = latest_per_key(edits, "order_item_id", "changed_at", "change_id").alias("edit")
    joined = landed.join(last, F.col("landed.order_item_id") == F.col("edit.order_item_id"), "full")
    edited = F.col("edit.order_item_id").isNotNull()
    values = [
        F.when(edited, F.col(f"edit.{f.name}")).otherwise(F.col(f"landed.{f.name}")).cast(f.dataType).alias(f.name)
        for f in STG_ORDER_ITEMS.fields
    ]
    return joined.where(~F.coalesce("edit.deleted", F.lit(False))).select(*values, F.col("edit.changed_at").alias("edited_at"))


def clean_lines_and_products(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean order lines and clean products from the landed tables."""
    return silver.clean_table(spark, source_dir, "stg_order_items"), silver.clean_table(spark, source_dir, "stg_products")


def reprice_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines repriced from the clean product catalog."""
    lines, products = clean_lines_and_products(spark, source_dir)
    return reprice_lines(lines, products)


def rollup_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders whose totals are rolled up from their clean lines."""
    return rollup_order_totals(
        silver.clean_table(spark, source_dir, "stg_orders"), silver.clean_table(spark, source_dir, "stg_order_items")
    )


def apply_order_item_edits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order lines corrected from the source's edit log to Silver and return them."""
    corrected = apply_order_item_edits(
        read_table(spark, source_dir, "raw_order_items"), read_table(spark, source_dir, "order_item_edits")
    )
    return Lake.of(spark).publish(corrected, silver.SILVER_LAYER, "corrected_order_items")


# Reference SQL (DuckDB dialect) over the raw tables.

APPLY_ORDER_ITEM_EDITS_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM order_item_edits) WHERE rn = 1),
landed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY _extracted_at DESC, _raw_id DESC) AS rn
                 FROM raw_order_items) WHERE rn = 1)
SELECT order_item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price, edited_at
FROM (SELECT order_item_id, order_id, product_id, quantity, unit_price, changed_at AS edited_at FROM last WHERE NOT deleted
      UNION ALL
      SELECT order_item_id, order_id, product_id, quantity, unit_price, NULL FROM landed
      WHERE order_item_id NOT IN (SELECT order_item_id FROM last))
"""

REPRICE_LINES_SQL = silver.with_silver_sql("""
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity,
       CAST(coalesce(p.price, l.unit_price) AS DECIMAL(10,2)) AS unit_price
FROM stg_order_items l LEFT JOIN stg_products p ON l.product_id = p.product_id
""")

ROLLUP_ORDER_TOTALS_SQL = silver.with_silver_sql("""
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       CAST(coalesce(t.s, o.total_amount) AS DECIMAL(12,2)) AS total_amount, o.updated_at
FROM stg_orders o LEFT JOIN (SELECT order_id, sum(quantity * unit_price) AS s FROM stg_order_items GROUP BY 1) t
ON o.order_id = t.order_id
""")
