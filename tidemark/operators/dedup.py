"""Keep one row per key.

`deduplicate` is a `row_number() == 1` filter over a window partitioned by
the key. Spark plans it with a partial `WindowGroupLimit` before the shuffle,
so every map task already reduces each key to one row: a hot key that holds
a third of the input costs a third of the map work but only one row per map
task in the shuffle, never one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__dedup_rn"


def deduplicate(df: DataFrame, partition_by: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """First row of each `partition_by` group under `order_by`.

    NULL keys form one group, as in a window. Give a total order (ending in a
    column that separates any two different rows) to make the choice among
    ties deterministic.
    """
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def newest_first(df: DataFrame, cursor: str | None, *tie_breaks: str) -> list[Column]:
    """Ordering for "newest version wins": the cursor descending, then each
    tie-break column present in `df` descending, NULLs last."""
    cols = ([cursor] if cursor else []) + [c for c in tie_breaks if c in df.columns]
    return [F.col(c).desc_nulls_last() for c in cols]


def drop_null_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose natural key columns are all present."""
    cols = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def latest_per_key(df: DataFrame, key: str, cursor: str | None, *tie_breaks: str) -> DataFrame:
    """Drop NULL keys, then keep the newest row of each key."""
    return deduplicate(drop_null_keys(df, key), key, newest_first(df, cursor, *tie_breaks))
