"""Salted joins for a hot join key.

Adaptive execution splits skewed sort-merge joins on its own; `salted_join`
is for sessions where that is off, or where a join type or plan shape keeps
it from applying. Each row of the large side gets a salt in [0, buckets)
from a hash of the whole row (the same on every task retry), each row of the
small side is repeated once per salt, and the join runs on (keys, salt): a
key that holds a third of the large side is spread over `buckets` tasks.
Every large-side row meets exactly one copy of its match, so inner and left
joins return the same rows as the unsalted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def salted_join(
    large: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner", buckets: int = 16
) -> DataFrame:
    """`large.join(small, on, how)` with the large side's keys salted over
    `buckets` values; `how` is 'inner' or 'left'."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports 'inner' and 'left' joins")
    if buckets < 1:
        raise ValueError("buckets must be positive")
    keys = [on] if isinstance(on, str) else list(on)
    salted = large.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(buckets)))
    copies = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted.join(copies, [*keys, _SALT], how).drop(_SALT)
