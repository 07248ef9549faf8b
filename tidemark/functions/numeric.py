"""Null-tolerant arithmetic and great-circle distance."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and the mile-to-kilometre factor of the distance
# formula; both are fixed so distances agree with other tools using them.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_add(*cols: Column | str) -> Column:
    """Row-wise total with NULL counted as 0."""
    if not cols:
        raise ValueError("safe_add needs at least one field")
    return functools.reduce(lambda a, b: a + b, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def safe_subtract(*cols: Column | str) -> Column:
    """First field minus the others, left to right, NULL counted as 0."""
    if not cols:
        raise ValueError("safe_subtract needs at least one field")
    return functools.reduce(lambda a, b: a - b, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio that is NULL where the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator), _c(denominator))


def haversine_distance(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str, unit: str = "mi"
) -> Column:
    """Great-circle distance between two points given in degrees.

    The argument of asin is clamped to 1 so rounding just above it gives the
    antipodal distance instead of NaN; NULL inputs stay NULL.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_c(x)) for x in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    clamped = F.when(h.isNull(), h).otherwise(F.least(F.lit(1.0), F.sqrt(h)))
    miles = 2 * EARTH_RADIUS_MILES * F.asin(clamped)
    return miles * KM_PER_MILE if unit == "km" else miles


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres."""
    return haversine_distance(lat1, lon1, lat2, lon2, unit="km")
