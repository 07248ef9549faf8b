"""Column-level functions: each takes and returns a `Column`, so they stay
inside Spark's generated code and compose with `select` and `withColumn`."""

from tidemark.functions.keys import NULL_KEY_TEXT, surrogate_key
from tidemark.functions.numeric import haversine_km, haversine_distance, safe_add, safe_divide, safe_subtract
from tidemark.functions.text import blank_as_null, title_case, trim_spaces
from tidemark.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "NULL_KEY_TEXT",
    "surrogate_key",
    "haversine_km",
    "haversine_distance",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "blank_as_null",
    "title_case",
    "trim_spaces",
    "url_host",
    "url_parameter",
    "url_path",
]
