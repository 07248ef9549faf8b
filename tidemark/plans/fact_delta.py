"""The stored sales fact brought up to date from newly landed rows.

A fact row depends on its line, its order and the order's payments. So only orders that a
new row names, or that an older version of the same line or payment named, can have changed
rows. Their part of the fact is built again from the raw rows that belong to them and
compared with the stored rows; months of the stored fact without a changed row stay as they
are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans import silver
from tidemark.plans.gold import GOLD_LAYER, build_fact_sales
from tidemark.schemas import FACT_SALES, RAW_TABLES
from tidemark.sources.lake import Lake
from tidemark.sources.parts import read_parts, replace_parts
from tidemark.sources.staging import stage

FACT_TABLE = "fact_sales_by_month"


def _month(date_key: str) -> Column:
    return F.coalesce(F.expr(f"{date_key} div 100").cast("int"), F.lit(0))


def store_fact_sales(lake: Lake, fact: DataFrame) -> None:
    """Write the whole sales fact in monthly parts."""
    replace_parts(lake, GOLD_LAYER, FACT_TABLE, fact, _month("date_key"))


def stored_fact_sales(lake: Lake) -> DataFrame:
    """The sales fact as it is stored."""
    return read_parts(lake, GOLD_LAYER, FACT_TABLE, FACT_SALES)


def orders_touched(raw: dict[str, DataFrame], since: datetime) -> DataFrame:
    """Ids of the orders whose fact rows the rows landed from `since` on can change."""
    touched = None
    for name in ("raw_orders", "raw_payments", "raw_order_items"):
        key = RAW_TABLES[name].key
        new = raw[name].where(F.col("_extracted_at") >= F.lit(since)).select(key).distinct()
        orders = raw[name].join(new, key, "left_semi").select("order_id")
        touched = orders if touched is None else touched.unionByName(orders)
    return touched.where(F.col("order_id").isNotNull()).distinct()


def _all_versions(rows: DataFrame, key: str, orders: DataFrame) -> DataFrame:
    """Every version of the rows of which some version belongs to one of `orders`."""
    return rows.join(rows.join(orders, "order_id", "left_semi").select(key).distinct(), key, "left_semi")


def refresh_fact_sales(lake: Lake, raw: dict[str, DataFrame], since: datetime) -> DataFrame:
    """Apply the rows landed from `since` on to the stored fact and return its changed rows.

    `change` is 'added', 'removed' or 'changed'; the other columns are those of the fact, for
    removed rows as they were. `raw` holds all landed rows, old and new. Running it again
    changes nothing and returns no rows.
    """
    orders = stage(orders_touched(raw, since))
    fresh = build_fact_sales(
        silver.clean_order_items(_all_versions(raw["raw_order_items"], "order_item_id", orders)),
        silver.clean_orders(raw["raw_orders"].join(orders, "order_id", "left_semi")),
        silver.clean_payments(_all_versions(raw["raw_payments"], "payment_id", orders)),
    )
    before = stored_fact_sales(lake).join(orders, "order_id", "left_semi")
    row = F.struct(*FACT_SALES.fieldNames())
    sides = before.select("order_item_id", row.alias("old")).join(fresh.select("order_item_id", row.alias("new")), "order_item_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = sides.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), F.coalesce("new", "old").alias("row"), "old", "new")
    changes = stage(compared.select("change", "row.*", _month("old.date_key").alias("old_month"), _month("new.date_key").alias("new_month")))

    months = changes.select(F.explode(F.array(F.when(F.col("change") != "added", F.col("old_month")), F.when(F.col("change") != "removed", F.col("new_month"))))).distinct()
    replaced = [r[0] for r in months.where("col is not null").collect()]
    if replaced:
        kept = read_parts(lake, GOLD_LAYER, FACT_TABLE, FACT_SALES, replaced).join(changes, "order_item_id", "left_anti")
        current = changes.where("change <> 'removed'").select(*FACT_SALES.fieldNames())
        replace_parts(lake, GOLD_LAYER, FACT_TABLE, kept.select(*current.columns).unionByName(current), _month("date_key"), replaced)
    return changes.drop("old_month", "new_month")
