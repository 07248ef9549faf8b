"""Streaming daily sales: sales and distinct orders per order date, kept
current as order lines and orders land.

One micro-batch stream reads the landed line and order files together. Each
batch appends its newest raw row per key to the order and line change logs
(loads numbered by batch id), then updates the daily table by difference:
for every order the batch touches (orders in the batch, and every order any
version of a batch line points to) it computes the order's contribution
(date, sales, one order) from the logs before the batch and after it, and
adds after minus before per date. Only touched orders are joined and summed;
finding them scans the two logs.

Replays are idempotent: the "before" state reads only loads numbered below
the batch id, and each version of the daily table is stored as the load of
its batch, so a batch replayed after a restart recomputes the same version.
Every few batches the two change logs are compacted (newest raw row per
key), so finding the touched orders scans a compacted version plus the
recent loads rather than the whole history.
Lines may arrive before or long after their order; nothing is dropped for
lateness, and an order's newer version moves its lines to the new date.

Payments are not read: the sales fact takes its rows and amounts from lines
and orders only, so payments cannot change daily sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.plans import gold, silver
from tidemark.plans.gold import date_key
from tidemark.schemas import RAW_ORDER_ITEMS, RAW_ORDERS
from tidemark.sources.lake import Lake
from tidemark.streaming.upsert import BATCH_COL, compact_log, read_landing, read_log_below, stream_paths

LAYER = "gold_stream"
# Batches between compactions of the order and line change logs.
COMPACT_EVERY = 8
DAILY_SCHEMA = "date_key int, sales decimal(31,2), orders bigint"
CONTRIBUTION_SCHEMA = "date_key int, order_id bigint, sales decimal(31,2)"


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales and distinct orders per date_key over clean orders and lines."""
    per_order = order_contributions(orders, lines)
    return per_order.groupBy("date_key").agg(
        F.sum("sales").cast("decimal(31,2)").alias("sales"), F.count("*").cast("long").alias("orders")
    )


def order_contributions(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per clean order with at least one clean line: its date_key and sales."""
    fact = lines.select("order_id", "quantity", "unit_price").join(
        orders.select("order_id", "order_date"), "order_id", "inner"
    )
    return fact.groupBy(date_key(F.col("order_date")).alias("date_key"), "order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(31,2)").alias("sales")
    )


def _contributions_of(
    spark: SparkSession, orders_log: DataFrame | None, lines_log: DataFrame | None, touched: DataFrame
) -> DataFrame:
    """Contributions of the touched orders as the logs stand. Only rows of
    touched orders (and every version of their lines) reach the dedup."""
    if orders_log is None or lines_log is None:
        return spark.createDataFrame([], CONTRIBUTION_SCHEMA)
    orders = silver.clean_orders(orders_log.join(touched, "order_id", "left_semi"))
    line_ids = lines_log.join(touched, "order_id", "left_semi").select("order_item_id").distinct()
    lines = silver.clean_order_items(lines_log.join(line_ids, "order_item_id", "left_semi"))
    return order_contributions(orders, lines.join(touched, "order_id", "left_semi"))


def daily_sales_stream(
    spark: SparkSession,
    orders_landing: str,
    lines_landing: str,
    lake: Lake,
    name: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the daily sales stream over the two landing folders until no landed rows remain; return the daily table."""
    orders_log, lines_log, daily_name = f"{name}_orders_log", f"{name}_lines_log", f"{name}_daily"
    # Each row fills one of two typed columns and leaves the other NULL.
    orders_in = read_landing(spark, orders_landing, RAW_ORDERS).select(F.struct("*").alias("order"))
    lines_in = read_landing(spark, lines_landing, RAW_ORDER_ITEMS).select(F.struct("*").alias("line"))

    def update(batch: DataFrame, batch_id: int) -> None:
        raw_orders = batch.where(F.col("order").isNotNull()).select("order.*")
        raw_lines = batch.where(F.col("line").isNotNull()).select("line.*")
        batch_col = F.lit(batch_id).cast("long")
        new_orders = latest_per_key(raw_orders, "order_id", "updated_at", *silver.LANDING_ORDER).withColumn(
            BATCH_COL, batch_col
        )
        new_lines = latest_per_key(
            raw_lines, "order_item_id", None, "_generation_id", *silver.LANDING_ORDER
        ).withColumn(BATCH_COL, batch_col)
        written_lines = lake.append(new_lines, LAYER, lines_log, batch_id)
        written_orders = lake.append(new_orders, LAYER, orders_log, batch_id)

        after_lines = read_log_below(lake, LAYER, lines_log, below=batch_id + 1)
        line_orders = after_lines.join(written_lines.select("order_item_id"), "order_item_id", "left_semi")
        touched = (
            written_orders.select("order_id")
            .unionByName(line_orders.select("order_id"))
            .where(F.col("order_id").isNotNull())
            .distinct()
        )
        before = _contributions_of(
            spark,
            read_log_below(lake, LAYER, orders_log, below=batch_id),
            read_log_below(lake, LAYER, lines_log, below=batch_id),
            touched,
        )
        after = _contributions_of(
            spark, read_log_below(lake, LAYER, orders_log, below=batch_id + 1), after_lines, touched
        )
        delta = after.select("date_key", "sales", F.lit(1).cast("long").alias("orders")).unionByName(
            before.select("date_key", (-F.col("sales")).alias("sales"), F.lit(-1).cast("long").alias("orders"))
        )
        earlier = [n for n in lake.loads(LAYER, daily_name) if n < batch_id]
        previous = (
            lake.read_load(LAYER, daily_name, earlier[-1])
            if earlier
            else spark.createDataFrame([], DAILY_SCHEMA)
        )
        merged = (
            previous.select("date_key", "sales", "orders")
            .unionByName(delta)
            .groupBy("date_key")
            .agg(F.sum("sales").cast("decimal(31,2)").alias("sales"), F.sum("orders").cast("long").alias("orders"))
            .where(F.col("orders") > 0)
        )
        lake.append(merged, LAYER, daily_name, batch_id)
        if compact_every > 0 and (batch_id + 1) % compact_every == 0:
            compact_log(lake, orders_log, "order_id", "updated_at", batch_id, LAYER)
            compact_log(lake, lines_log, "order_item_id", None, batch_id, LAYER)

    query = (
        orders_in.unionByName(lines_in, allowMissingColumns=True)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = lake.loads(LAYER, daily_name)
    if not versions:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return lake.read_load(LAYER, daily_name, versions[-1]).select("date_key", "sales", "orders")


def daily_sales_from_landing(spark: SparkSession, orders_landing: str, lines_landing: str) -> DataFrame:
    """The daily sales stream over two landing folders; a later call goes on where this one stopped."""
    lake, checkpoint, name = stream_paths(spark, "daily_sales", orders_landing, lines_landing)
    return daily_sales_stream(spark, orders_landing, lines_landing, lake, name, checkpoint)


# Reference SQL (DuckDB dialect): the daily table over the whole landed input.

DAILY_SALES_SQL = gold.with_star_sql("""
SELECT date_key, CAST(sum(line_amount) AS DECIMAL(31,2)) AS sales, count(DISTINCT order_id) AS orders
FROM fact_sales GROUP BY date_key
""")
