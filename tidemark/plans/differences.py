"""Where two loads of a table differ, as ranges of ids.

Both loads are summed up in blocks of neighbouring ids, each with its row count and a
checksum. Blocks whose sums agree are equal and closed; only the rows of the others are read
again and compared. What is compared thus follows the differences, not the table.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.ordering import running_sums, with_neighbour
from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

#: Ids in a block.
BLOCK_IDS = 1024
#: Ranges of ids that the second reading is narrowed to, at most; row groups outside them are skipped.
READ_RANGES = 64


def _block(key: str, block_ids: int) -> Column:
    return F.floor(F.col(key) / F.lit(block_ids)).cast("bigint")


def _sums(rows: DataFrame, key: str, columns: list[str], block_ids: int, side: str) -> DataFrame:
    # NULL has no hash of its own, so each value is hashed with whether it is NULL.
    content = F.xxhash64(key, *[x for c in columns for x in (c, F.isnull(c))])
    digest = F.struct(F.count("*").alias("n"), F.sum(content.cast("decimal(38,0)")).alias("sum"))
    return rows.groupBy(_block(key, block_ids).alias("block")).agg(digest.alias(side), F.min(key).alias(f"{side}_first"))


def differing_rows(earlier: DataFrame, later: DataFrame, key: str, columns: list[str], block_ids: int = BLOCK_IDS) -> DataFrame:
    """(key, difference, old, new) for the rows of all blocks that differ, and one equal row for each block that doesn't.

    `difference` is 'missing' if only `later` has the key, 'extra' if only `earlier` has it,
    'changed' if any of `columns` differs, else 'equal'; `old` and `new` hold the columns. Both
    sides have one row per key, a whole number.
    """
    blocks = stage(_sums(earlier, key, columns, block_ids, "old").join(_sums(later, key, columns, block_ids, "new"), "block", "full"))
    same = F.col("old").eqNullSafe(F.col("new"))
    closed = blocks.where(same).select(F.col("old_first").alias(key), F.lit("equal").alias("difference"))
    opened = blocks.where(~same).select("block")

    bounds = opened.agg(F.min("block"), F.max("block")).first()
    if bounds[0] is None:
        ranges = []
    else:
        width = (bounds[1] - bounds[0]) // READ_RANGES + 1
        near = opened.groupBy(F.floor((F.col("block") - bounds[0]) / width)).agg(F.min("block").alias("low"), F.max("block").alias("high"))
        ranges = [(r["low"] * block_ids, (r["high"] + 1) * block_ids - 1) for r in near.collect()]
    in_range = reduce(lambda a, b: a | b, (F.col(key).between(*r) for r in ranges), F.lit(False))

    def values(rows: DataFrame, side: str) -> DataFrame:
        held = rows.where(in_range).withColumn("block", _block(key, block_ids)).join(opened, "block", "left_semi")
        return held.select(key, F.struct(*columns).alias(side))

    difference = (
        F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").when(~F.col("old").eqNullSafe(F.col("new")), "changed").otherwise("equal")
    )
    compared = values(earlier, "old").join(values(later, "new"), key, "full").withColumn("difference", difference)
    return compared.unionByName(closed, allowMissingColumns=True)


def difference_ranges(earlier: DataFrame, later: DataFrame, key: str, columns: list[str], measure: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Longest runs of neighbouring keys with the same difference.

    (first_id, last_id, difference, lines, change of `measure`, one of `columns`). A key that neither side has does
    not end a run; an equal row does. Every differing row lies in exactly one run.
    """
    change = (F.coalesce(F.col(f"new.{measure}"), F.lit(0)) - F.coalesce(F.col(f"old.{measure}"), F.lit(0))).alias("change")
    rows = differing_rows(earlier, later, key, columns, block_ids).select(F.col(key).alias("id"), "difference", change)
    beside = with_neighbour(rows, [], [F.col("id")], {"difference": "before"}, 1)
    starts = beside.withColumn("starts", (~F.col("difference").eqNullSafe(F.col("before"))).cast("bigint"))
    runs = running_sums(starts, [F.col("id")], {"run": "starts"}).where("difference <> 'equal'")
    return runs.groupBy("run", "difference").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("lines"), F.sum("change").alias(f"{measure}_difference")
    ).select("first_id", "last_id", "difference", "lines", f"{measure}_difference")


# The day on which all order lines were read again in full.
REFRESH_DAY = datetime(2025, 10, 8, tzinfo=timezone.utc)


def source_difference_ranges_job(spark: SparkSession, source_dir: str, refresh_day: datetime = REFRESH_DAY) -> DataFrame:
    """Ranges of order lines that a full refresh shows differently from all loads before it."""
    lines, landed = read_table(spark, source_dir, "raw_order_items"), F.col("_extracted_at")
    latest = lambda rows: latest_per_key(rows, "order_item_id", None, "_extracted_at", "_raw_id")
    earlier = latest(lines.where(landed < F.lit(refresh_day)))
    refresh = latest(lines.where((landed >= F.lit(refresh_day)) & (landed < F.lit(refresh_day + timedelta(days=1)))))
    return difference_ranges(earlier, refresh, "order_item_id", ["order_id", "product_id", "quantity", "unit_price"], "quantity")


# Reference SQL (DuckDB dialect) over the raw tables.


def _load_sql(condition: str) -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY _extracted_at DESC, _raw_id DESC) AS rn
  FROM raw_order_items WHERE {condition}) WHERE rn = 1)"""


SOURCE_DIFFERENCE_RANGES_SQL = f"""
WITH compared AS (
  SELECT coalesce(o.order_item_id, n.order_item_id) AS id, coalesce(n.quantity, 0) - coalesce(o.quantity, 0) AS change,
         CASE WHEN o.order_item_id IS NULL THEN 'missing' WHEN n.order_item_id IS NULL THEN 'extra'
              WHEN o.order_id IS DISTINCT FROM n.order_id OR o.product_id IS DISTINCT FROM n.product_id
                OR o.quantity <> n.quantity OR o.unit_price <> n.unit_price THEN 'changed' ELSE 'equal' END AS difference
  FROM {_load_sql(f"_extracted_at < TIMESTAMPTZ '{REFRESH_DAY}'")} o
  FULL JOIN {_load_sql(f"_extracted_at >= TIMESTAMPTZ '{REFRESH_DAY}' AND _extracted_at < TIMESTAMPTZ '{REFRESH_DAY + timedelta(days=1)}'")} n USING (order_item_id)),
numbered AS (SELECT *, row_number() OVER (ORDER BY id) - row_number() OVER (PARTITION BY difference ORDER BY id) AS run FROM compared)
SELECT min(id) AS first_id, max(id) AS last_id, difference, count(*) AS lines, CAST(sum(change) AS BIGINT) AS quantity_difference
FROM numbered WHERE difference <> 'equal' GROUP BY difference, run
"""
