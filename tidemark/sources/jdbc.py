"""Extracting a source table over JDBC into Bronze.

The read is split into `num_partitions` parallel range queries on a numeric
key column between bounds taken from the source itself, so no single
connection reads the whole table. An optional cursor mark turns it into an
incremental extract, pushed to the database as a WHERE clause.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.bronze import BRONZE_LAYER, stamp
from tidemark.sources.lake import Lake


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """Least and greatest key, read with one small aggregate query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    values = {k.lower(): v for k, v in row.asDict().items()}
    return values["lo"], values["hi"]


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict | None = None,
    where: str | None = None,
) -> DataFrame:
    """The table as `num_partitions` parallel range reads on `key`."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    source = table if where is None else f"(SELECT * FROM {table} WHERE {where}) src"
    if lo is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(
        url,
        source,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )


def ingest_jdbc(
    lake: Lake,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    run_time: datetime,
    generation: int,
    load: int,
    properties: dict | None = None,
    where: str | None = None,
) -> DataFrame:
    """Extract `table` and append it, stamped, as one Bronze load."""
    rows = read_jdbc_partitioned(lake.spark, url, table, key, num_partitions, properties, where)
    stamped = stamp(rows, f"{table}/{load}", run_time, generation, load)
    return lake.append(stamped, BRONZE_LAYER, table, load)
