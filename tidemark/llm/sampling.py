"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def hashed_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About `rows` rows of `df`, or all if it has no more: those whose id has a low hash.

    A filter, so no row moves, and a retried task picks the same rows. Rows with a NULL id share one hash.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(id_col), F.lit(_SLOTS)) < int(_SLOTS * rows / total))
