"""Products: what sells together, what was charged against the catalog, and
keeping the catalog current from the product API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import deduplicate, latest_per_key, newest_first
from tidemark.operators.skew import salted_join
from tidemark.plans import silver
from tidemark.sources import product_feed
from tidemark.sources.lake import Lake
from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table


def products_bought_together(raw_order_items: DataFrame) -> DataFrame:
    """For every two products that share an order: the orders holding both,
    the orders holding each, and the lift, which is how much more often they
    meet than by chance.

    An order is the set of its products, however often a line repeats. The sets
    are written once; pairs are counted map-side before they are shuffled.
    """
    baskets = stage(
        raw_order_items.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    )
    n_baskets = baskets.select("order_id").distinct().count()
    first = baskets.select("order_id", F.col("product_id").alias("product_a"))
    second = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders"))
    )
    per_product = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders").cast("double") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def price_variance(raw_order_items: DataFrame, stg_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Order lines charged at another price than the catalog showed at the end
    of the order date (UTC), with the amount over- (+) or undercharged (-).

    Each product's prices become one row holding its last price of each day, so
    the lines meet one row per product; the lines are salted, which spreads a
    best-selling product over tasks.
    """
    money = "decimal(10,2)"
    lines = latest_per_key(raw_order_items, "order_item_id", None, "_extracted_at", "_raw_id").select(
        "order_item_id", "order_id", "product_id", "quantity", F.col("unit_price").cast(money).alias("unit_price")
    )
    dated = lines.join(stg_orders.select("order_id", "order_date"), "order_id")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86400).cast("int"))
    known = raw_products.where(F.col("product_id").isNotNull()).withColumn("day", utc_day)
    daily = deduplicate(known, ["product_id", "day"], newest_first(known, "updated_at", "_extracted_at", "_raw_id"))
    prices = daily.groupBy("product_id").agg(F.collect_list(F.struct("day", F.col("price").cast(money).alias("price"))).alias("prices"))
    by_then = F.array_max(F.filter("prices", lambda p: p["day"] <= F.col("order_date")))
    priced = salted_join(dated, prices, "product_id").withColumn("catalog_price", by_then["price"])
    return priced.where(F.col("unit_price") != F.col("catalog_price")).select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "catalog_price",
        (F.col("quantity") * (F.col("unit_price") - F.col("catalog_price"))).cast("decimal(31,2)").alias("variance"),
    )


# Catalog column -> (column of the typed product feed, text rule or None).
FEED_COLUMNS = {
    "product_name": ("title", "trim"),
    "category": ("category", "title"),
    "brand": ("brand", "trim"),
    "price": ("price", None),
    "in_stock": ("in_stock", None),
}


def refresh_product_catalog(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """The catalog with newer product-API data merged in: a product whose feed
    row is later than its catalog row takes the feed's values, unknown products
    are added, and where the feed has no value the catalog's stays. `source`
    names where each row comes from."""
    texts = silver.standardize_text(feed, {name: rule for name, rule in FEED_COLUMNS.values() if rule})
    news = texts.select(
        F.col("product_id").alias("__id"),
        F.coalesce("source_updated_at", "fetched_at").alias("__at"),
        *[F.col(name).alias(f"__{column}") for column, (name, _) in FEED_COLUMNS.items()],
    )
    merged = catalog.join(news, F.col("product_id") == F.col("__id"), "full")
    newer = F.col("__id").isNotNull() & (F.col("product_id").isNull() | (F.col("__at") > F.col("updated_at")))
    return merged.withColumn("__newer", newer).select(
        F.coalesce("product_id", "__id").alias("product_id"),
        *[
            F.when(F.col("__newer"), F.coalesce(f"__{c}", c)).otherwise(F.col(c)).cast(catalog.schema[c].dataType).alias(c)
            for c in ("product_name", "category", "brand", "price", "in_stock")
        ],
        F.when(F.col("__newer"), F.col("__at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(F.col("__newer"), "feed").otherwise("catalog").alias("source"),
    )


# Jobs over the landed tables.


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products by how often and how much more than by chance they share an order."""
    return products_bought_together(read_table(spark, source_dir, "raw_order_items"))


def price_variance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose price differs from the catalog price of the order date."""
    return price_variance(
        read_table(spark, source_dir, "raw_order_items"),
        silver.clean_table(spark, source_dir, "stg_orders"),
        read_table(spark, source_dir, "raw_products"),
    )


def refresh_product_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product-API responses, merge them into the clean catalog, write it and return it."""
    feed = product_feed.ingest_product_feed_job(spark, source_dir)
    refreshed = refresh_product_catalog(silver.clean_table(spark, source_dir, "stg_products"), feed)
    return Lake.of(spark).publish(refreshed, silver.SILVER_LAYER, "product_catalog")


# Reference SQL (DuckDB dialect) over the raw tables.

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.a AS product_a, p.b AS product_b, p.n AS orders, x.n AS orders_a, y.n AS orders_b,
       p.n * (SELECT count(DISTINCT order_id) FROM baskets) / CAST(x.n * y.n AS DOUBLE) AS lift
FROM pairs p JOIN sizes x ON x.product_id = p.a JOIN sizes y ON y.product_id = p.b
"""

PRICE_VARIANCE_SQL = silver.with_silver_sql("""
SELECT order_item_id, order_id, product_id, order_date, quantity, unit_price, catalog_price,
       CAST(quantity * (unit_price - catalog_price) AS DECIMAL(31,2)) AS variance
FROM (
  SELECT l.order_item_id, l.order_id, l.product_id, o.order_date, l.quantity, CAST(l.unit_price AS DECIMAL(10,2)) AS unit_price,
         CAST(p.price AS DECIMAL(10,2)) AS catalog_price,
         row_number() OVER (PARTITION BY l.order_item_id ORDER BY p.updated_at DESC, p._extracted_at DESC, p._raw_id DESC) AS rn
  FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY _extracted_at DESC, _raw_id DESC) AS landed FROM raw_order_items) l
  JOIN stg_orders o ON o.order_id = l.order_id
  JOIN raw_products p ON p.product_id = l.product_id AND p.updated_at < CAST(o.order_date + 1 AS TIMESTAMPTZ)
  WHERE l.landed = 1)
WHERE rn = 1 AND unit_price <> catalog_price
""")

REFRESH_PRODUCT_CATALOG_SQL = silver.with_silver_sql(f"""
SELECT coalesce(c.product_id, f.product_id) AS product_id,
       CASE WHEN newer THEN coalesce(trim(f.title), c.product_name) ELSE c.product_name END AS product_name,
       CASE WHEN newer THEN coalesce(f.clean_category, c.category) ELSE c.category END AS category,
       CASE WHEN newer THEN coalesce(trim(f.brand), c.brand) ELSE c.brand END AS brand,
       CASE WHEN newer THEN coalesce(f.price, c.price) ELSE c.price END AS price,
       CASE WHEN newer THEN coalesce(f.in_stock, c.in_stock) ELSE c.in_stock END AS in_stock,
       CASE WHEN newer THEN f.at ELSE c.updated_at END AS updated_at,
       CASE WHEN newer THEN 'feed' ELSE 'catalog' END AS source,
FROM (SELECT coalesce(c.product_id, f.product_id) AS id,
             f.product_id IS NOT NULL AND (c.product_id IS NULL OR f.at > c.updated_at) AS newer
      FROM stg_products c FULL JOIN feed f ON f.product_id = c.product_id)
LEFT JOIN stg_products c ON c.product_id = id LEFT JOIN feed f ON f.product_id = id
""", extra_ctes=f"""
feed AS (SELECT *, coalesce(source_updated_at, fetched_at) AS at, {silver._title_sql('category')} AS clean_category
         FROM ({product_feed.PRODUCTS_FROM_FEED_SQL}))
""")
