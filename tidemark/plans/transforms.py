"""General table transforms applied to the project's tables: pattern scans,
by-name unions, star selects, blank-to-NULL, unpivot, histograms, value
counts, calendar spines, URL breakdowns and great-circle distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import haversine_km
from tidemark.functions.urls import url_host, url_parameter, url_path
from tidemark.operators.generate import date_spine
from tidemark.operators.reshape import blank_to_null, column_values, histogram, select_star, union_relations, unpivot
from tidemark.plans import silver
from tidemark.schemas import LOAD_COLUMNS
from tidemark.sources.catalog import scan_by_pattern
from tidemark.sources.customer_csv import CUSTOMERS_FROM_CSV_SQL, customers_from_csv
from tidemark.sources.tables import read_table


def scan_by_pattern_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw tables except order lines, as one table of load metadata."""
    rows = scan_by_pattern(spark, source_dir, "RAW_%", exclude="%order_items")
    return rows.select("_source_relation", "_raw_id", "_extracted_at", "_generation_id", "updated_at")


def union_relations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers and customers from uploaded files in one table."""
    clean = silver.clean_table(spark, source_dir, "stg_customers")
    uploaded = customers_from_csv(spark, source_dir)
    return union_relations([clean, uploaded], ["silver_customers", "customer_csv"])


def select_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed orders without load columns, every column prefixed src_."""
    return select_star(read_table(spark, source_dir, "raw_orders"), except_cols=LOAD_COLUMNS, prefix="src_")


def blank_to_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed customers with every empty string turned into NULL."""
    return blank_to_null(read_table(spark, source_dir, "raw_customers"))


def unpivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product attributes as (field_name, value) text rows."""
    products = read_table(spark, source_dir, "raw_products")
    return unpivot(
        products,
        exclude=["product_id", "_raw_id"],
        remove=["updated_at", "_extracted_at", "_meta", "_generation_id"],
        field_name="field_name",
        value_name="value",
    )


def histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders per 100-wide total bucket over 0..1000, with under- and
    overflow buckets."""
    orders = silver.clean_table(spark, source_dir, "stg_orders")
    return histogram(orders, "total_amount", 0, 1000, 10).select(
        "bucket", F.col("__rows").cast("long").alias("orders")
    )


def column_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw status codes exactly as stored, most frequent first."""
    return column_values(read_table(spark, source_dir, "raw_orders"), "status")


def date_spine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months from the first order month up to the month after the last."""
    orders = silver.clean_table(spark, source_dir, "stg_orders")
    bounds = orders.agg(
        F.trunc(F.min("order_date"), "month").alias("start"),
        F.add_months(F.trunc(F.max("order_date"), "month"), 1).alias("end"),
    )
    return date_spine(bounds, "month")


def _url_counts(df: DataFrame, value, name: str) -> DataFrame:
    return df.groupBy(value.alias(name)).agg(F.count("*").alias("requests"))


def url_host_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-API requests per host of the request URL."""
    feed = read_table(spark, source_dir, "product_feed")
    return _url_counts(feed, url_host("request_url"), "host")


def url_path_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-API requests per URL path (no leading slash or query string)."""
    feed = read_table(spark, source_dir, "product_feed")
    return _url_counts(feed, url_path("request_url"), "path")


def url_parameter_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-API requests per value of the `category` query parameter."""
    feed = read_table(spark, source_dir, "product_feed")
    return _url_counts(feed, url_parameter("request_url", "category"), "value")


def distance_to_point(
    df: DataFrame, lat_col: str, lon_col: str, lat: float, lon: float, name: str = "distance_km"
) -> DataFrame:
    """Add the great-circle distance in kilometres from each row's point to
    one fixed point."""
    return df.withColumn(name, haversine_km(F.col(lat_col), F.col(lon_col), F.lit(lat), F.lit(lon)))


# Reference SQL (DuckDB dialect) over the raw tables.

_HOST_STRIPPED = "replace(replace(replace(request_url, 'android-app://', ''), 'http://', ''), 'https://', '')"
_PATH_STRIPPED = "replace(replace(request_url, 'http://', ''), 'https://', '')"

URL_HOST_COUNTS_SQL = f"""
SELECT split_part(split_part({_HOST_STRIPPED}, '/', 1), '?', 1) AS host, count(*) AS requests
FROM product_feed GROUP BY 1
"""

URL_PATH_COUNTS_SQL = f"""
SELECT CASE WHEN instr(s, '/') > 0 THEN split_part(substr(s, instr(s, '/') + 1), '?', 1)
            WHEN instr(s, '?') > 0 THEN '' ELSE s END AS path, count(*) AS requests
FROM (SELECT {_PATH_STRIPPED} AS s FROM product_feed) GROUP BY 1
"""

URL_PARAMETER_COUNTS_SQL = """
SELECT nullif(split_part(split_part(request_url, 'category=', 2), '&', 1), '') AS value, count(*) AS requests
FROM product_feed GROUP BY 1
"""

SELECT_STAR_SQL = """
SELECT order_id AS src_order_id, customer_id AS src_customer_id, order_date AS src_order_date,
       status AS src_status, total_amount AS src_total_amount, updated_at AS src_updated_at
FROM raw_orders
"""

BLANK_TO_NULL_SQL = """
SELECT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(city, '') AS city,
       nullif(country, '') AS country, signup_date, updated_at, nullif(_raw_id, '') AS _raw_id,
       _extracted_at, nullif(_meta, '') AS _meta, _generation_id
FROM raw_customers
"""

UNPIVOT_SQL = "\nUNION ALL\n".join(
    f"SELECT product_id, _raw_id, '{c}' AS field_name, CAST({c} AS VARCHAR) AS value FROM raw_products"
    for c in ("product_name", "category", "brand", "price", "in_stock")
)

HISTOGRAM_SQL = silver.with_silver_sql("""
SELECT CASE WHEN total_amount IS NULL THEN NULL WHEN total_amount < 0 THEN 0 WHEN total_amount >= 1000 THEN 11
            ELSE CAST(floor(total_amount / 100) AS INTEGER) + 1 END AS bucket, count(*) AS orders
FROM stg_orders GROUP BY 1
""")

COLUMN_VALUES_SQL = """
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT status AS value, count(*) AS n FROM raw_orders GROUP BY 1)
"""

DATE_SPINE_SQL = silver.with_silver_sql("""
SELECT CAST(d AS DATE) AS date_month FROM (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS d
  FROM stg_orders)
""")

SCAN_BY_PATTERN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS _source_relation, _raw_id, _extracted_at, _generation_id, updated_at FROM {n}"
    for n in ("raw_customers", "raw_orders", "raw_payments", "raw_products")
)

UNION_RELATIONS_SQL = silver.with_silver_sql(
    """
SELECT 'silver_customers' AS _source_relation, customer_id, first_name, last_name, email, phone, city, country,
       signup_date, updated_at, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
FROM stg_customers
UNION ALL
SELECT 'customer_csv', customer_id, first_name, last_name, email, phone, city, country, signup_date,
       CAST(NULL AS TIMESTAMPTZ), file_name, line_no
FROM uploaded
""",
    extra_ctes=f"uploaded AS ({CUSTOMERS_FROM_CSV_SQL})",
)
