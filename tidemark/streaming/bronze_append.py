"""Streaming form of the incremental Bronze sync.

Landed source files are appended to the Bronze table as they arrive. The
file source's own offset log is the cursor: each file is read once, and the
file sink's commit log makes every append exactly-once, so a restart after a
stop neither loses nor repeats rows. Each row is stamped like a batch load,
with the micro-batch's processing time as its extraction time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.lake import Lake

BRONZE_STREAM_LAYER = "bronze_stream"


def bronze_stream_append(
    spark: SparkSession,
    landed: DataFrame,
    lake: Lake,
    table: str,
    checkpoint: str,
    generation: int,
) -> DataFrame:
    """Append every landed row, stamped with load columns, until no landed
    file remains; return the Bronze table."""
    stamped = landed.select(
        *landed.columns,
        F.expr("uuid()").alias("_raw_id"),
        F.current_timestamp().alias("_extracted_at"),
        F.to_json(F.struct(F.array().cast("array<string>").alias("changes"))).alias("_meta"),
        F.lit(generation).cast("long").alias("_generation_id"),
    )
    path = lake.path(BRONZE_STREAM_LAYER, table)
    query = (
        stamped.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stamped.schema).parquet(path)
