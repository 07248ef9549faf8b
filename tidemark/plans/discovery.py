"""What the tables of an undocumented source mean: which columns refer to which tables, and which identify a row."""

from __future__ import annotations

import json
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.functions.keys import content_digest
from tidemark.schemas import LOAD_COLUMNS, RAW_TABLES
from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

#: Share of a column's rows, in percent, that may hold no id of the table it refers to.
MAX_ORPHAN_PERCENT = 5


def discover_references(tables: dict[str, DataFrame], excluded: Collection[str] = LOAD_COLUMNS) -> DataFrame:
    """Whole-number columns whose values are, but for a few orphans, ids of another table; a table's id is its first column.

    (table_name, column_name, referenced_table, rows, orphan_rows, used_share): the column's
    non-NULL rows, those whose value the id never has, and the share of the id's values that the
    column holds.

    All columns are shuffled by value together, once. Each value then has the set of columns
    that hold it, and values with the same set are summed up, so what is left to compare is as
    small as the number of different sets.
    """
    columns = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if f.dataType == LongType() and f.name not in excluded]
    values = None
    for i, (table, name) in enumerate(columns):
        rows = tables[table].select(F.col(name).alias("value"), F.lit(i).alias("holder")).where("value is not null")
        values = rows if values is None else values.unionByName(rows)
    held = [F.count(F.when(F.col("holder") == i, 1)).alias(f"n{i}") for i in range(len(columns))]
    by_value = values.groupBy("value").agg(*held)
    sets = by_value.groupBy(F.array(*[F.col(f"n{i}") > 0 for i in range(len(columns))]).alias("held")).agg(
        F.count("*").alias("values"), F.array(*[F.sum(f"n{i}") for i in range(len(columns))]).alias("n")
    )

    ids = {table: columns.index((table, df.columns[0])) for table, df in tables.items() if (table, df.columns[0]) in columns}
    pairs = [
        {"table_name": table, "column_name": name, "referenced_table": other, "i": i, "id": at}
        for i, (table, name) in enumerate(columns)
        for other, at in ids.items()
        if other != table
    ]
    kinds = "array<struct<table_name: string, column_name: string, referenced_table: string, i: int, id: int>>"
    pair = F.explode(F.from_json(F.lit(json.dumps(pairs)), kinds)).alias("pair")
    each = sets.select("*", pair).select("pair.*", "values", F.expr("n[pair.i]").alias("rows"), F.expr("held[pair.i]").alias("here"), F.expr("held[pair.id]").alias("there"))
    found = each.groupBy("table_name", "column_name", "referenced_table").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("there"), 0).otherwise(F.col("rows"))).alias("orphan_rows"),
        (F.sum(F.expr("if(here and there, values, 0)")) / F.sum(F.expr("if(there, values, 0)"))).alias("used_share"),
    )
    return found.where((F.col("rows") > 0) & (100 * F.col("orphan_rows") <= MAX_ORPHAN_PERCENT * F.col("rows")))


#: Rows of the sample that rules out most sets of columns before the whole table is read.
SAMPLE_ROWS = 20_000
#: One in so many values of a set of columns is counted before all of them are.
VALUE_SHARE = 50


def _shared(rows: DataFrame, sets: list[tuple[str, ...]], one_in: int = 1) -> set[tuple[str, ...]]:
    """Those of `sets` in which two rows agree, looking at one in `one_in` of the values that a set has."""
    if not sets:
        return set()

    keys = rows.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), content_digest(*s).alias("digest")) for i, s in enumerate(sets)])))
    keys = keys.select("i", "digest.*").where(F.pmod("a", F.lit(one_in)) == 0)
    repeated = keys.groupBy("i", "a", "b").agg(F.count("*").alias("n")).where("n > 1").select("i").distinct()
    return {sets[r["i"]] for r in repeated.collect()}


def smallest_keys(rows: DataFrame) -> list[tuple[str, ...]]:
    """All smallest sets of columns that tell any two different rows apart; none for fewer than two different rows.

    Sets are tried by size, and a set that holds a known key is passed over. Two rows that agree
    rule a set out, so those of a sample are compared first. Rows that agree seldom both get into
    a sample of a large table. So the sets that stand it are then tried on a share of their own
    values, with all rows that have them, and only the few that stand this too are counted over
    all rows. NULL is a value like any other.
    """
    distinct = stage(rows.distinct())
    total = distinct.count()
    if total < 2:
        return []
    parts = total // SAMPLE_ROWS + 1
    sample = distinct.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == 0).cache()
    keys: list[tuple[str, ...]] = []
    for size in range(1, len(rows.columns) + 1):
        standing = [s for s in combinations(rows.columns, size) if not any(set(k) <= set(s) for k in keys)]
        if not standing:
            break
        # A table of one part is its own sample.
        for tried, one_in in ((sample, 1), (distinct, min(parts, VALUE_SHARE)), (distinct, 1))[: 3 if parts > 1 else 1]:
            shared = _shared(tried, standing, one_in)
            standing = [s for s in standing if s not in shared]
        keys += standing
    sample.unpersist()
    return keys


def discover_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, column_count) for every smallest key of every table, columns joined by commas in table order."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        keys = dict(zip(tables, pool.map(smallest_keys, tables.values())))
    found = [(name, ",".join(key), len(key)) for name, of_table in keys.items() for key in of_table]
    return next(iter(tables.values())).sparkSession.createDataFrame(found, "table_name string, key_columns string, column_count int")


# Jobs over the landed tables.

LINKED_TABLES = (*RAW_TABLES, "order_item_edits", "customer_locations", "depots")


def discover_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the landed tables that can refer to another table, with their orphans."""
    return discover_references({name: read_table(spark, source_dir, name) for name in LINKED_TABLES})


def discover_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest keys of the raw tables over their source columns."""
    return discover_keys({name: read_table(spark, source_dir, name).select(*table.source_columns) for name, table in RAW_TABLES.items()})
