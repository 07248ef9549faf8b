"""Source-to-target reconciliation and order-total checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import gold, silver
from tidemark.sources.tables import read_raw

MEASURE_TYPE = "decimal(38,2)"


MEASURES = ("customers_rows", "products_rows", "orders_rows", "lines_rows", "lines_quantity", "lines_amount")


def reconcile(source: DataFrame, target: DataFrame, measures=MEASURES) -> DataFrame:
    """Compare two one-row DataFrames of measures (one column each): per
    measure source_value, target_value, difference = target - source and
    matched = (difference is 0). The tiny (measure, value) sides are joined
    on the measure name."""
    from tidemark.operators.reshape import columns_to_rows

    def rows(df: DataFrame, name: str) -> DataFrame:
        typed = df.select(*[F.coalesce(F.col(m), F.lit(0)).cast(MEASURE_TYPE).alias(m) for m in measures])
        return columns_to_rows(typed, measures, "measure", name)

    j = rows(source, "source_value").join(rows(target, "target_value"), "measure", "full")
    diff = (F.col("target_value") - F.col("source_value")).cast(MEASURE_TYPE)
    return j.select(
        "measure",
        "source_value",
        "target_value",
        diff.alias("difference"),
        F.coalesce(diff == 0, F.lit(False)).alias("matched"),
    )


def reconcile_source_target(stg: dict[str, DataFrame], g: dict[str, DataFrame]) -> DataFrame:
    """Row counts and sums of the clean layer against the star schema: one
    fused aggregate per table, and the fact rolled up per order first so
    distinct orders, rows, units and amount come from one partially
    aggregated pass."""
    from tidemark.operators.reshape import fold_one_row

    li = stg["stg_order_items"]
    source = fold_one_row(
        [
            stg["stg_customers"].agg(F.count("*").alias("customers_rows")),
            stg["stg_products"].agg(F.count("*").alias("products_rows")),
            stg["stg_orders"].agg(F.count("*").alias("orders_rows")),
            li.agg(
                F.count("*").alias("lines_rows"),
                F.sum("quantity").alias("lines_quantity"),
                F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_amount"),
            ),
        ]
    )
    per_order = g["fact_sales"].groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum("line_amount").alias("a")
    )
    target = fold_one_row(
        [
            g["dim_customer"].agg(F.count("*").alias("customers_rows")),
            g["dim_product"].agg(F.count("*").alias("products_rows")),
            per_order.agg(
                F.count("order_id").alias("orders_rows"),
                F.sum("n").alias("lines_rows"),
                F.sum("q").alias("lines_quantity"),
                F.sum("a").alias("lines_amount"),
            ),
        ]
    )
    return reconcile(source, target)


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines (0 when
    they have none). Lines are summed per order before the join."""
    sums = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_total"))
    joined = orders.select("order_id", "total_amount").join(sums, "order_id", "left")
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0)).cast("decimal(31,2)")
    return (
        joined.select("order_id", "total_amount", lines_total.alias("lines_total"))
        .withColumn("difference", (F.col("total_amount") - F.col("lines_total")).cast("decimal(32,2)"))
        .where(~F.col("total_amount").eqNullSafe(F.col("lines_total")))
    )


def reconcile_source_target_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and sums of the clean layer against the star schema built from it."""
    stg = silver.silver_tables(read_raw(spark, source_dir))
    return reconcile_source_target(stg, gold.gold_tables(stg))


def reconcile_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders whose stored total differs from the sum of their clean lines."""
    return reconcile_order_totals(
        silver.clean_table(spark, source_dir, "stg_orders"), silver.clean_table(spark, source_dir, "stg_order_items")
    )


# Reference SQL (DuckDB dialect) over the raw tables.

RECONCILE_ORDER_TOTALS_SQL = silver.with_silver_sql("""
SELECT order_id, total_amount, lines_total, CAST(total_amount - lines_total AS DECIMAL(32,2)) AS difference FROM (
  SELECT o.order_id, o.total_amount, CAST(coalesce(t.s, 0) AS DECIMAL(31,2)) AS lines_total
  FROM stg_orders o LEFT JOIN (SELECT order_id, sum(quantity * unit_price) AS s FROM stg_order_items GROUP BY 1) t
  ON o.order_id = t.order_id)
WHERE total_amount IS DISTINCT FROM lines_total
""")

RECONCILE_SOURCE_TARGET_SQL = gold.with_star_sql("""
SELECT measure, CAST(s AS DECIMAL(38,2)) AS source_value, CAST(t AS DECIMAL(38,2)) AS target_value,
       CAST(t - s AS DECIMAL(38,2)) AS difference, coalesce(t - s = 0, false) AS matched FROM (
  SELECT 'customers_rows' AS measure, (SELECT count(*) FROM stg_customers) AS s, (SELECT count(*) FROM dim_customer) AS t
  UNION ALL SELECT 'products_rows', (SELECT count(*) FROM stg_products), (SELECT count(*) FROM dim_product)
  UNION ALL SELECT 'orders_rows', (SELECT count(*) FROM stg_orders), (SELECT count(DISTINCT order_id) FROM fact_sales)
  UNION ALL SELECT 'lines_rows', (SELECT count(*) FROM stg_order_items), (SELECT count(*) FROM fact_sales)
  UNION ALL SELECT 'lines_quantity', (SELECT coalesce(sum(quantity), 0) FROM stg_order_items), (SELECT coalesce(sum(quantity), 0) FROM fact_sales)
  UNION ALL SELECT 'lines_amount', (SELECT coalesce(sum(quantity * unit_price), 0) FROM stg_order_items),
                                   (SELECT coalesce(sum(line_amount), 0) FROM fact_sales))
""")
