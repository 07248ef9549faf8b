"""Typed products from landed product-API responses.

A response is usable when it succeeded (HTTP 200) and its body is one JSON
object with an integer `id`. The body is parsed with Spark's JSON reader
against a declared schema; `price` is read as text so that a number and
numeric text both become a decimal. Unusable responses go to a quarantine
with the reason. Of the usable ones, each product keeps its latest fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dedup import deduplicate
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_table

BODY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("in_stock", T.BooleanType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField(
            "rating",
            T.StructType([T.StructField("rate", T.DoubleType()), T.StructField("count", T.LongType())]),
        ),
    ]
)

PRODUCTS_LAYER = "ingest"


def parse_product_feed(feed: DataFrame) -> DataFrame:
    """Every landed response with its parsed body and a `reason` that is
    NULL for a usable response."""
    body = F.col("body")
    # As the only element of an array, since the parser alone ignores what follows the first object.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    is_object = F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))
    # The id must be a JSON integer: its raw text is digits only.
    id_text = F.get_json_object(body, "$.id")
    parsed = feed.withColumn(
        "doc", F.from_json(body, BODY_SCHEMA, {"mode": "PERMISSIVE", "allowNumericLeadingZeros": "false"})
    )
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(body.isNull(), F.lit("no_body"))
        .when(~is_object, F.lit("not_a_json_object"))
        .when(id_text.isNull(), F.lit("missing_id"))
        .when(~id_text.rlike(r"^-?[0-9]+$") | F.col("doc.id").isNull(), F.lit("id_not_integer"))
    )
    return parsed.withColumn("reason", reason)


def _utc_timestamp(text: Column) -> Column:
    """A timestamp from ISO text with a full date; text without a zone is UTC, other text NULL."""
    zoned = text.rlike(r"[0-9]\s*(Z|UTC|GMT|[+-][0-9]{1,2}(:?[0-9]{2})?)$")
    utc = (
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"), F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))))
    )
    return utc.try_cast("timestamp")


def typed_products(parsed: DataFrame) -> DataFrame:
    """One row per product id: its usable response with the latest
    fetched_at, then the larger response_id."""
    usable = parsed.where(F.col("reason").isNull())
    price = F.trim(F.col("doc.price")).try_cast("decimal(10,2)")
    rows = usable.select(
        F.col("doc.id").alias("product_id"),
        F.col("doc.title").alias("title"),
        F.col("doc.category").alias("category"),
        F.col("doc.brand").alias("brand"),
        price.alias("price"),
        F.col("doc.in_stock").alias("in_stock"),
        F.col("doc.rating.rate").alias("rating_rate"),
        F.col("doc.rating.count").alias("rating_count"),
        _utc_timestamp(F.trim(F.col("doc.updated_at"))).alias("source_updated_at"),
        "response_id",
        "fetched_at",
    )
    return deduplicate(rows, "product_id", [F.col("fetched_at").desc_nulls_last(), F.col("response_id").desc()])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unusable input with the reason it was set aside."""
    unusable = parsed.where(F.col("reason").isNotNull())
    return unusable.select("response_id", "fetched_at", "http_status", "reason").dropDuplicates(["response_id"])


def ingest_product_feed(lake: Lake, feed: DataFrame) -> DataFrame:
    """Write the quarantine and the typed product table; return the latter."""
    parsed = parse_product_feed(feed)
    lake.publish(quarantine(parsed), PRODUCTS_LAYER, "product_feed_quarantine")
    return lake.publish(typed_products(parsed), PRODUCTS_LAYER, "products_from_feed")


def ingest_product_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed product-API responses into the typed product table and its quarantine."""
    return ingest_product_feed(Lake.of(spark), read_table(spark, source_dir, "product_feed"))


# Reference SQL (DuckDB dialect) of the typed product table over the landed
# responses (view `product_feed`).
PRODUCTS_FROM_FEED_SQL = """
SELECT product_id, title, category, brand, price, in_stock, rating_rate, rating_count, source_updated_at,
       response_id, fetched_at
FROM (
  SELECT CAST(json_extract(body, '$.id') AS BIGINT) AS product_id,
         json_extract_string(body, '$.title') AS title,
         json_extract_string(body, '$.category') AS category,
         json_extract_string(body, '$.brand') AS brand,
         TRY_CAST(trim(json_extract_string(body, '$.price')) AS DECIMAL(10,2)) AS price,
         TRY_CAST(json_extract(body, '$.in_stock') AS BOOLEAN) AS in_stock,
         TRY_CAST(json_extract(body, '$.rating.rate') AS DOUBLE) AS rating_rate,
         TRY_CAST(json_extract(body, '$.rating.count') AS BIGINT) AS rating_count,
         TRY_CAST(json_extract_string(body, '$.updated_at') AS TIMESTAMPTZ) AS source_updated_at,
         response_id, fetched_at,
         row_number() OVER (PARTITION BY CAST(json_extract(body, '$.id') AS BIGINT)
                            ORDER BY fetched_at DESC NULLS LAST, response_id DESC) AS rn
  FROM (SELECT DISTINCT ON (response_id) * FROM product_feed ORDER BY response_id)
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT'))
WHERE rn = 1
"""
