"""Streaming Silver tables fed by landed raw files.

`upsert_stream` keeps a Silver table current as raw rows land. Each
micro-batch is reduced to its newest raw row per key (load columns kept)
and appended to the table's change log as the load numbered by the batch
id; a batch that is replayed after a restart rewrites the same load, so the
checkpoint plus the load number give exactly-once results. The current
table is the batch cleaner applied to the log: the newest row per key over
all batches (greatest cursor, then the latest landing), so a row arriving
after a newer version of its key never replaces it, late rows are never
dropped (no watermark), and the result equals the batch Silver job over the
same rows.

`compact_log` folds the log up to a batch into a snapshot of the newest raw
row per key, so reading the table costs the snapshot plus the later batches
instead of the whole history.

`dedup_stream` lands each order line once: Spark's stateful
`dropDuplicates` on the line id emits a line the first time it is seen, into
a file sink whose commit log makes the output exactly-once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.plans import silver
from tidemark.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PAYMENTS, RawTable
from tidemark.sources.lake import Lake, checkpoint_root

STREAM_LAYER = "silver_stream"
BATCH_COL = "_batch_id"


def read_landing(spark: SparkSession, landing_dir: str, table: RawTable, files_per_trigger: int = 4) -> DataFrame:
    """Landed raw files of one table as a stream, oldest files first."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


THROUGH_COL = "_through_batch"


def _compacted(log_name: str) -> str:
    return f"{log_name}_compacted"


def read_log_below(lake: Lake, layer: str, log_name: str, below: int | None = None) -> DataFrame | None:
    """The change log's rows from loads numbered below `below` (all loads
    when None): the newest compacted version that covers only such loads,
    plus the loads after it."""
    versions = [v for v in lake.loads(layer, _compacted(log_name)) if below is None or v < below]
    loads = lake.read_log(layer, log_name, below=below)
    if not versions:
        return None if loads is None else loads.drop("load")
    through = versions[-1]
    rows = lake.read_load(layer, _compacted(log_name), through).drop(THROUGH_COL)
    if loads is not None and any(n > through for n in lake.loads(layer, log_name) if below is None or n < below):
        rows = rows.unionByName(loads.where(F.col("load") > F.lit(through)).drop("load"), allowMissingColumns=True)
    return rows


def write_compacted(lake: Lake, layer: str, log_name: str, rows: DataFrame, through: int) -> None:
    """Store `rows` as what the change log holds up to batch `through`."""
    lake.append(rows.withColumn(THROUGH_COL, F.lit(through).cast("long")), layer, _compacted(log_name), through)


def compact_log(
    lake: Lake, log_name: str, key: str, cursor: str | None, through: int, layer: str = STREAM_LAYER
) -> None:
    """Fold the change log up to batch `through` into a compacted version
    holding the newest raw row per key (load columns kept, so ties still
    resolve as in the batch job), stored as version `through`. Readers then
    read that version plus only the later loads; the log itself is left as
    is, and re-running a compaction rewrites the same version."""
    rows = read_log_below(lake, layer, log_name, below=through + 1)
    if rows is None:
        return
    order = (silver.LANDING_ORDER if cursor else ("_generation_id", *silver.LANDING_ORDER)) + (BATCH_COL,)
    newest = latest_per_key(rows, key, cursor, *order)
    write_compacted(lake, layer, log_name, newest, through)


def read_maintained(lake: Lake, log_name: str) -> DataFrame | None:
    """Every row of the change log, through the newest compacted version."""
    return read_log_below(lake, STREAM_LAYER, log_name)


def upsert_stream(
    spark: SparkSession,
    stream: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    key: str,
    cursor: str,
    lake: Lake,
    table: str,
    checkpoint: str,
    compact_every: int = 0,
) -> DataFrame:
    """Run the stream until no landed rows remain and return the maintained
    table (see module doc). With `compact_every` = n > 0, every n-th batch
    also folds the log into a compacted snapshot."""
    log_name = f"{table}_log"

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, key, cursor, *silver.LANDING_ORDER)
        lake.append(newest.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), STREAM_LAYER, log_name, batch_id)
        if compact_every > 0 and (batch_id + 1) % compact_every == 0:
            compact_log(lake, log_name, key, cursor, batch_id)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = read_maintained(lake, log_name)
    if rows is None:
        return clean(spark.createDataFrame([], stream.schema))
    return clean(rows)


def dedup_stream(stream: DataFrame, lake: Lake, table: str, checkpoint: str) -> DataFrame:
    """Land each order line once (typed as the clean layer types it) and
    return the landed table."""
    typed = silver.conform_types(stream.where(F.col("order_item_id").isNotNull()), silver.STG_ORDER_ITEMS)
    path = lake.path(STREAM_LAYER, table)
    query = (
        typed.dropDuplicates(["order_item_id"])
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lake.spark.read.schema(silver.STG_ORDER_ITEMS).parquet(path)


# Batches between compactions of a streaming Silver table's change log.
COMPACT_EVERY = 8


def stream_paths(spark: SparkSession, name: str, *landing_dirs: str) -> tuple[Lake, str, str]:
    """Lake, checkpoint folder and table name of the stream over the given landing
    folders. They are the same on every start, so a stream goes on where it stopped."""
    stream = f"{name}_{hashlib.md5('|'.join(landing_dirs).encode()).hexdigest()[:12]}"
    return Lake.of(spark), f"{checkpoint_root(spark)}/streams/{stream}", stream


def orders_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders kept current from landed raw order files."""
    lake, ck, name = stream_paths(spark, "stg_orders", landing_dir)
    return upsert_stream(
        spark,
        read_landing(spark, landing_dir, RAW_ORDERS),
        silver.clean_orders,
        "order_id",
        "updated_at",
        lake,
        name,
        ck,
        COMPACT_EVERY,
    )


def payments_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver payments kept current from landed raw payment files."""
    lake, ck, name = stream_paths(spark, "stg_payments", landing_dir)
    return upsert_stream(
        spark,
        read_landing(spark, landing_dir, RAW_PAYMENTS),
        silver.clean_payments,
        "payment_id",
        "updated_at",
        lake,
        name,
        ck,
        COMPACT_EVERY,
    )


def customers_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver customers kept current from landed raw customer files."""
    lake, ck, name = stream_paths(spark, "stg_customers", landing_dir)
    return upsert_stream(
        spark,
        read_landing(spark, landing_dir, RAW_CUSTOMERS),
        silver.clean_customers,
        "customer_id",
        "updated_at",
        lake,
        name,
        ck,
        COMPACT_EVERY,
    )


def order_items_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver order lines landed once each from landed raw line files."""
    lake, ck, name = stream_paths(spark, "stg_order_items", landing_dir)
    return dedup_stream(read_landing(spark, landing_dir, RAW_ORDER_ITEMS), lake, name, ck)
