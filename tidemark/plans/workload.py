"""How many orders were open at each moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordering import running_sums
from tidemark.sources.tables import read_table

#: States in which an order needs no more work.
CLOSED_STATUSES = ("COMPLETED", "CANCELLED", "RETURNED")


def open_orders_over_time(raw_orders: DataFrame) -> DataFrame:
    """(day, opened, closed, open_at_end, peak_open) for every day from the first opening to the last event.

    An order is open from its first version until just before its first closed one. `peak_open`
    is the most orders open at any one moment of the day, those from earlier days included.

    The openings and closings are summed up by moment and swept in order: the running sum over
    them is the number of open orders, at any number of events.
    """
    status = F.upper(F.trim(F.translate("status", "\t", " ")))
    orders = raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("updated_at").alias("opened"), F.min(F.when(status.isin(*CLOSED_STATUSES), F.col("updated_at"))).alias("closed")
    )
    orders = orders.where("closed is null or closed > opened")
    opening = orders.select(F.col("opened").alias("moment"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closing = orders.where("closed is not null").select(F.col("closed").alias("moment"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    events = opening.unionByName(closing)
    span = events.agg(F.date_trunc("day", F.min("moment")).alias("first"), F.date_trunc("day", F.max("moment")).alias("last")).where("first is not null")
    # Each day starts with what is left from the day before.
    midnights = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("moment"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    moments = events.unionByName(midnights).groupBy("moment").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    swept = running_sums(moments.withColumn("change", F.col("opened") - F.col("closed")), [F.col("moment")], {"open": "change"})
    return swept.groupBy(F.to_date("moment").alias("day")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max_by("open", "moment").alias("open_at_end"), F.max("open").alias("peak_open")
    )


def open_orders_over_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders open on each day, with the peak within the day."""
    return open_orders_over_time(read_table(spark, source_dir, "raw_orders"))


# Reference SQL (DuckDB dialect) over the raw tables.

OPEN_ORDERS_OVER_TIME_SQL = r"""
WITH orders AS (
  SELECT order_id, min(updated_at) AS opened,
         min(updated_at) FILTER (upper(trim(status, E' \t')) IN ('COMPLETED', 'CANCELLED', 'RETURNED')) AS closed
  FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id),
events AS (
  SELECT opened AS moment, 1 AS o, 0 AS c FROM orders WHERE closed IS NULL OR closed > opened
  UNION ALL SELECT closed, 0, 1 FROM orders WHERE closed > opened),
days AS (SELECT unnest(generate_series(date_trunc('day', min(moment)), date_trunc('day', max(moment)), INTERVAL 1 DAY)) AS day FROM events),
moments AS (SELECT moment, sum(o) AS o, sum(c) AS c FROM (FROM events UNION ALL SELECT day, 0, 0 FROM days) GROUP BY moment),
swept AS (SELECT *, sum(o - c) OVER (ORDER BY moment) AS open FROM moments)
SELECT CAST(moment AS DATE) AS day, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed,
       CAST(arg_max(open, moment) AS BIGINT) AS open_at_end, CAST(max(open) AS BIGINT) AS peak_open
FROM swept GROUP BY 1
"""
