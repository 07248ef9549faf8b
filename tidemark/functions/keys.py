"""Hashed surrogate keys.

A key is the lower-case hex MD5 of the key fields rendered as text and joined
by '-'. Hashing instead of looking keys up means the fact table never has to
join a dimension to get its foreign keys, so it can be built without
shuffling the dimensions at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL field inside a surrogate key; keys built by
# other tools from the same data must match, so this value is fixed.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

_FLOAT_TYPES = (T.FloatType, T.DoubleType)


def surrogate_key(*cols: Column | str, legacy_nulls: bool = False) -> Column:
    """MD5 of the fields as text joined by '-'; a NULL field becomes
    `NULL_KEY_TEXT`, or '' when `legacy_nulls` is set.

    The separator is not escaped, so ('a-b', 'c') and ('a', 'b-c') give the
    same key; callers key on ids, where that cannot happen.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one field")
    null_text = F.lit("" if legacy_nulls else NULL_KEY_TEXT)
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), null_text) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)


def check_key_types(schema: T.StructType, cols: list[str]) -> None:
    """Reject float key fields: their text form is not a stable identity."""
    for name in cols:
        if isinstance(schema[name].dataType, _FLOAT_TYPES):
            raise TypeError(f"surrogate key field {name!r} is floating point")


def content_digest(*columns: str) -> Column:
    """128 bits that are equal for rows with equal values, as a struct of two hashes.

    NULL is a value of its own: it has no hash, so each value is hashed with whether it is NULL.
    """
    values = [x for c in columns for x in (F.col(c), F.isnull(c))]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
