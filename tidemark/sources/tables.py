"""Reading landed tables by name with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.schemas import OTHER_TABLES, RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    """Path of a landed table in `source_dir`."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table from `source_dir` (one Parquet dataset per name).

    Raw tables and the landed feeds are read with their declared schema, so
    no job depends on schema inference; other tables use the file schema.
    """
    schema = RAW_TABLES[name].schema if name in RAW_TABLES else OTHER_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_csv_files(spark: SparkSession, path: str, schema: StructType, bad_record_column: str = "_bad_record") -> DataFrame:
    """CSV files with a header, typed by `schema`. Rows that do not fit the
    schema keep their raw text in `bad_record_column` (NULL for good rows),
    so a loader can quarantine them instead of failing or guessing."""
    with_bad = StructType(list(schema.fields) + [StructField(bad_record_column, StringType())])
    return (
        spark.read.schema(with_bad)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", bad_record_column)
        .option("multiLine", False)
        .csv(path)
    )


def read_json_files(
    spark: SparkSession, path: str, schema: StructType, bad_record_column: str = "_bad_record"
) -> DataFrame:
    """JSON-lines files typed by `schema`; unparsable lines keep their text
    in `bad_record_column`."""
    with_bad = StructType(list(schema.fields) + [StructField(bad_record_column, StringType())])
    return (
        spark.read.schema(with_bad)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", bad_record_column)
        .json(path)
    )


def read_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All five raw tables of the order system, keyed by table name."""
    return {name: read_table(spark, source_dir, name) for name in RAW_TABLES}
