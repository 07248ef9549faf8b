"""How far the values of each load depart from those of all loads before it.

Every load is summed up once: a quantile sketch for each number column and the counts of each
code of text columns. The summaries are kept in the lake, so a later run reads only the rows
of new loads, and earlier loads are compared through their merged summaries.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.lake import Lake, lake_root, new_version
from tidemark.sources.tables import read_raw

#: Number and text columns to watch, by table.
NUMBERS = {"raw_products": ["price"], "raw_orders": ["total_amount"], "raw_order_items": ["quantity", "unit_price"], "raw_payments": ["amount"]}
CODES = {"raw_customers": ["country"], "raw_products": ["category"], "raw_orders": ["status"], "raw_payments": ["payment_method", "payment_status"]}

PROFILE_LAYER, PROFILE_TABLE = "quality", "load_profile"
#: Size of a quantile sketch: shares are right to about 0.003.
SKETCH_SIZE = 1024
#: Values by which two sketches are compared, each standing for an equal share of the rows.
VALUES = 200


def summarize_loads(rows: DataFrame, table: str) -> DataFrame:
    """One row for each load and code of a text column, and for each load's sketch of a number column.

    `n` is the number of rows it stands for; the row without value and sketch counts the NULLs.
    """
    loads = rows.withColumn("load_date", F.to_date("_extracted_at"))
    parts = []
    if CODES.get(table):
        codes = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.upper(F.trim(c)).alias("value")) for c in CODES[table]]))
        counted = loads.select("load_date", codes).groupBy("column_name", "load_date", "value").agg(F.count("*").alias("n"))
        parts.append(counted.withColumn("sketch", F.lit(None).cast("binary")))
    if NUMBERS.get(table):
        sums = [x for c in NUMBERS[table] for x in (F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias(f"sketch_{c}"), F.count(c).alias(f"n_{c}"))]
        sketches = loads.groupBy("load_date").agg(F.count("*").alias("all"), *sums)
        row = lambda c, sketch, n: F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), sketch.alias("sketch"), n.alias("n"))
        both = [x for c in NUMBERS[table] for x in (row(c, F.col(f"sketch_{c}"), F.col(f"n_{c}")), row(c, F.lit(None).cast("binary"), F.col("all") - F.col(f"n_{c}")))]
        parts.append(sketches.select("load_date", F.inline(F.array(*both))).where("n > 0"))
    columns = [F.lit(table).alias("table_name"), "column_name", "load_date", "value", "sketch", "n"]
    summary = parts[0].select(*columns)
    return summary.unionByName(parts[1].select(*columns)) if len(parts) > 1 else summary


def profile_new_loads(lake: Lake, raw: dict[str, DataFrame]) -> DataFrame:
    """Add the summaries of loads landed since the last run and return all summaries. Days count as complete once summed up."""
    known = lake.read_log(PROFILE_LAYER, PROFILE_TABLE)
    last = {r["table_name"]: r["day"] for r in known.groupBy("table_name").agg(F.max("load_date").alias("day")).collect()} if known else {}
    new = None
    for table in dict.fromkeys([*CODES, *NUMBERS]):
        rows = raw[table]
        if table in last:
            rows = rows.where(F.col("_extracted_at") >= F.lit(last[table] + timedelta(days=1)).cast("timestamp"))
        summary = summarize_loads(rows, table)
        new = summary if new is None else new.unionByName(summary)
    lake.append(new.coalesce(8), PROFILE_LAYER, PROFILE_TABLE, len(lake.loads(PROFILE_LAYER, PROFILE_TABLE)))
    return lake.read_log(PROFILE_LAYER, PROFILE_TABLE).drop("load")


def _greatest_gap(one: str, other: str) -> Column:
    """The greatest difference between two sketches' shares of values up to a point."""
    shares = F.array(*[F.lit((i + 0.5) / VALUES) for i in range(VALUES)])
    values = F.struct(F.kll_sketch_get_quantile_double(one, shares).alias("a"), F.kll_sketch_get_quantile_double(other, shares).alias("b"))

    def gap(v: Column) -> Column:
        up_to = lambda side, x: F.size(F.filter(v[side], lambda y: y <= x)) / F.lit(VALUES)
        return F.array_max(F.transform(F.array_distinct(F.concat(v["a"], v["b"])), lambda x: F.abs(up_to("a", x) - up_to("b", x))))

    # Inside the array the values are worked out once, not for each comparison.
    return F.transform(F.array(values), gap)[0]


def load_drift(profile: DataFrame, since: date | None = None) -> DataFrame:
    """(table_name, column_name, load_date, rows, null_share, earlier_null_share, drift) of each load but a table's first.

    `drift` is the greatest difference, over all x, between the shares of numbers up to x, or for
    text between the shares of any one code; NULL if either side has no values. With `since`, only
    loads from that day on are compared.
    """
    key = ["table_name", "column_name", "load_date"]
    loads = profile.select(*key).distinct().where(F.lit(True) if since is None else F.col("load_date") >= F.lit(since))
    rows = profile.withColumnRenamed("load_date", "day")
    pairs = loads.join(rows, ["table_name", "column_name"]).where("day <= load_date")
    own, is_null = F.col("day") == F.col("load_date"), F.col("value").isNull() & F.col("sketch").isNull()
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    totals = pairs.groupBy(*key).agg(
        count(own).alias("rows"),
        count(own & is_null).alias("nulls"),
        count(~own).alias("earlier_rows"),
        count(~own & is_null).alias("earlier_nulls"),
        F.max(F.when(own, F.col("sketch"))).alias("sketch"),
        F.kll_merge_agg_double(F.when(~own, F.col("sketch"))).alias("earlier_sketch"),
    )
    codes = pairs.where("value is not null").groupBy(*key, "value").agg(count(own).alias("n"), count(~own).alias("earlier_n"))
    share = lambda n, rows, nulls: F.col(n) / (F.col(rows) - F.col(nulls))
    both = (F.col("rows") > F.col("nulls")) & (F.col("earlier_rows") > F.col("earlier_nulls"))
    compared = totals.where(both)
    gap = F.abs(share("n", "rows", "nulls") - share("earlier_n", "earlier_rows", "earlier_nulls"))
    of_codes = compared.join(codes, key).groupBy(*key).agg(F.max(gap).alias("drift"))
    of_numbers = compared.where("sketch is not null").select(*key, _greatest_gap("sketch", "earlier_sketch").alias("drift"))
    return totals.where("earlier_rows > 0").join(of_codes.unionByName(of_numbers), key, "left").select(
        *key, "rows", (F.col("nulls") / F.col("rows")).alias("null_share"), (F.col("earlier_nulls") / F.col("earlier_rows")).alias("earlier_null_share"), "drift"
    )


def load_profile_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of every load's watched columns, from summaries written to a new profile."""
    lake = Lake.of(spark, f"{lake_root(spark)}/runs/load-profile-{new_version()}")
    return load_drift(profile_new_loads(lake, read_raw(spark, source_dir)))
