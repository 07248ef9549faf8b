"""Finding landed tables by name pattern and reading them as one table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.reshape import union_relations
from tidemark.sources.lake import _fs
from tidemark.sources.tables import read_table

TABLE_SUFFIX = ".parquet"


def like_to_regex(pattern: str) -> re.Pattern:
    """A SQL LIKE pattern ('%' any run, '_' one character) as a
    case-insensitive regular expression."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE | re.DOTALL)


def list_tables(spark: SparkSession, source_dir: str) -> list[str]:
    """Names of the tables landed in `source_dir` (`<name>.parquet`)."""
    fs, p = _fs(spark, source_dir)
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(TABLE_SUFFIX):
            names.append(name[: -len(TABLE_SUFFIX)])
    return sorted(names)


def relations_by_pattern(
    spark: SparkSession, source_dir: str, table_pattern: str, exclude: str | None = None
) -> list[str]:
    """Table names matching the LIKE pattern (ignoring case), less those
    matching `exclude`."""
    inc = like_to_regex(table_pattern)
    exc = like_to_regex(exclude) if exclude else None
    return [n for n in list_tables(spark, source_dir) if inc.match(n) and not (exc and exc.match(n))]


def scan_by_pattern(
    spark: SparkSession,
    source_dir: str,
    table_pattern: str,
    exclude: str | None = None,
    source_column_name: str = "_source_relation",
) -> DataFrame:
    """Every matching table as one table (by-name union, missing columns
    NULL), each row tagged with its table's name."""
    names = relations_by_pattern(spark, source_dir, table_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    frames = [read_table(spark, source_dir, n) for n in names]
    return union_relations(frames, names, source_column_name=source_column_name)
