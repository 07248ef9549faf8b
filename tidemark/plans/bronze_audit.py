"""The sync log read back from the raw layer: what each sync landed, and
which rows it landed behind a cursor an incremental reader had already
passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.schemas import RAW_TABLES
from tidemark.sources.tables import read_raw


def sync_id(meta_col: str = "_meta") -> F.Column:
    """The integer `sync_id` of the load metadata JSON, NULL if unreadable."""
    return F.get_json_object(F.col(meta_col), "$.sync_id").try_cast("long")


def load_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table, sync and generation: rows, distinct and NULL keys, and the
    first and last extraction time. Distinct keys are counted in two
    partially aggregated levels."""
    parts = []
    for name, table in RAW_TABLES.items():
        df = raw[name].select(
            sync_id().alias("sync_id"),
            F.col("_generation_id").alias("generation"),
            F.col(table.key).alias("key"),
            "_extracted_at",
        )
        per_key = df.groupBy("sync_id", "generation", "key").agg(
            F.count("*").alias("n"),
            F.min("_extracted_at").alias("lo"),
            F.max("_extracted_at").alias("hi"),
        )
        per_sync = per_key.groupBy("sync_id", "generation").agg(
            F.sum("n").alias("rows"),
            F.count("key").alias("distinct_keys"),
            F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
            F.min("lo").alias("first_extracted_at"),
            F.max("hi").alias("last_extracted_at"),
        )
        parts.append(
            per_sync.select(
                F.lit(name).alias("table_name"),
                "sync_id",
                F.col("generation").cast("long"),
                F.col("rows").cast("long"),
                F.col("distinct_keys").cast("long"),
                F.col("null_keys").cast("long"),
                "first_extracted_at",
                "last_extracted_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_row_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and sync with late rows: rows landed with a cursor value
    below the greatest cursor value of any earlier sync of the same
    generation (rows a cursor-based reader would have skipped).

    The per-sync high-water marks form a small table (one row per sync);
    the running maximum over earlier syncs is a window over that table,
    then joined back to the rows on (generation, sync).
    """
    parts = []
    for name, table in RAW_TABLES.items():
        df = raw[name].select(
            sync_id().alias("sync_id"), F.col("_generation_id").alias("generation"), F.col(table.cursor).alias("cursor")
        )
        marks = df.groupBy("generation", "sync_id").agg(F.max("cursor").alias("__hi"))
        earlier = Window.partitionBy("generation").orderBy("sync_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = marks.where(F.col("sync_id").isNotNull()).select(
            "generation", "sync_id", F.max("__hi").over(earlier).alias("__before")
        )
        flagged = df.join(marks, ["generation", "sync_id"], "left")
        late = F.col("cursor").isNotNull() & F.col("__before").isNotNull() & (F.col("cursor") < F.col("__before"))
        per_sync = flagged.groupBy("sync_id", "generation").agg(
            F.count_if(late).alias("late_rows"), F.count("*").alias("total_rows")
        )
        parts.append(
            per_sync.where(F.col("late_rows") > 0).select(
                F.lit(name).alias("table_name"),
                "sync_id",
                F.col("generation").cast("long"),
                F.col("late_rows").cast("long"),
                F.col("total_rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sync log of the five raw tables."""
    return load_audit(read_raw(spark, source_dir))


def late_row_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Syncs that landed rows behind the cursor already read, per raw table."""
    return late_row_report(read_raw(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables.

_SYNC_SQL = "TRY_CAST(json_extract_string(_meta, '$.sync_id') AS BIGINT)"


def _load_audit_sql(name: str) -> str:
    key = RAW_TABLES[name].key
    return (
        f"SELECT '{name}' AS table_name, {_SYNC_SQL} AS sync_id, _generation_id AS generation, count(*) AS rows, "
        f"count(DISTINCT {key}) AS distinct_keys, count(*) FILTER (WHERE {key} IS NULL) AS null_keys, "
        f"min(_extracted_at) AS first_extracted_at, max(_extracted_at) AS last_extracted_at FROM {name} GROUP BY 2, 3"
    )


LOAD_AUDIT_SQL = "\nUNION ALL\n".join(_load_audit_sql(n) for n in RAW_TABLES)


def _late_sql(name: str) -> str:
    cursor = RAW_TABLES[name].cursor
    return f"""
SELECT '{name}' AS table_name, r.sync_id, r.generation,
       count(*) FILTER (WHERE r.c IS NOT NULL AND m.before IS NOT NULL AND r.c < m.before) AS late_rows, count(*) AS total_rows
FROM (SELECT {_SYNC_SQL} AS sync_id, _generation_id AS generation, {cursor} AS c FROM {name}) r
LEFT JOIN (
  SELECT generation, sync_id, max(hi) OVER (PARTITION BY generation ORDER BY sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT _generation_id AS generation, {_SYNC_SQL} AS sync_id, max({cursor}) AS hi FROM {name} GROUP BY 1, 2)
  WHERE sync_id IS NOT NULL) m
ON r.generation IS NOT DISTINCT FROM m.generation AND r.sync_id = m.sync_id
GROUP BY r.sync_id, r.generation
HAVING late_rows > 0"""


LATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_late_sql(n) for n in RAW_TABLES)

CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL = f"""
SELECT table_name, sync_id, lower_bound, upper_bound, next_lower_bound FROM (
  SELECT table_name, sync_id, first_extracted_at AS lower_bound, last_extracted_at AS upper_bound,
         lead(first_extracted_at) OVER (PARTITION BY table_name ORDER BY first_extracted_at, last_extracted_at) AS next_lower_bound
  FROM ({LOAD_AUDIT_SQL}))
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound > upper_bound
   OR (next_lower_bound IS NOT NULL AND upper_bound > next_lower_bound)
"""
