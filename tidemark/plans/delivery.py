"""Delivery planning: which depot serves which customer.

The nearest depot is found without comparing every customer with every depot.
Points are placed on the unit sphere, where neither the poles nor the date line
are special, and the space around it is cut into cubes as wide as the search
radius. A customer then meets only the depots of its own and the adjoining cubes,
which hold every depot within the radius. Customers without one within the radius
go on to the next, wider radius; the last radius covers the whole earth.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import EARTH_RADIUS_MILES, KM_PER_MILE, haversine_km
from tidemark.operators.dedup import latest_per_key
from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

EARTH_RADIUS_KM = EARTH_RADIUS_MILES * KM_PER_MILE

# The first search radius and how much wider each next one is.
FIRST_RADIUS_KM = 5.0
RADIUS_GROWTH = 4


def on_earth(df: DataFrame) -> DataFrame:
    """Rows whose coordinates are valid degrees (NULL and NaN are not)."""
    return df.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def _cube(width: float) -> list[Column]:
    """Indexes of the cube of the given width that holds a row's point on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / width).alias(name) for axis, name in zip(axes, "xyz")]


def _around(depots: DataFrame, width: float) -> DataFrame:
    """Every depot once for each of the 27 cubes from which it may be reached."""
    placed = depots.select("depot_id", F.col("latitude").alias("depot_lat"), F.col("longitude").alias("depot_lon"), *_cube(width))
    for axis in "xyz":
        placed = placed.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return placed


def nearest_depot(locations: DataFrame, depots: DataFrame) -> DataFrame:
    """One row per located customer: the nearest depot and its great-circle
    distance in kilometres; the smallest id among equally near depots.

    A customer's location is the one found last. Rows with invalid coordinates
    do not count; without any depot there are no rows.
    """
    pending = stage(
        latest_per_key(on_earth(locations), "customer_id", "located_at", "location_id").select("customer_id", "latitude", "longitude")
    )
    depots = stage(on_earth(depots).select("depot_id", "latitude", "longitude"))
    distance = haversine_km("latitude", "longitude", "depot_lat", "depot_lon")
    radius, found = FIRST_RADIUS_KM, []
    while not pending.isEmpty() or not found:
        whole_earth = radius >= math.pi * EARTH_RADIUS_KM
        # The straight line through the earth that spans the radius, a little wider against rounding.
        width = (2.0 if whole_earth else 2 * math.sin(radius / EARTH_RADIUS_KM / 2)) * (1 + 1e-9)
        near = pending.select("*", *_cube(width)).join(_around(depots, width), ["x", "y", "z"], "left")
        nearest = F.min(F.struct(distance.alias("km"), "depot_id")).alias("nearest")
        checked = stage(near.groupBy("customer_id", "latitude", "longitude").agg(nearest))
        if whole_earth:
            found.append(checked.where("nearest.km IS NOT NULL"))
            break
        within = F.coalesce(F.col("nearest.km") <= radius, F.lit(False))
        found.append(checked.where(within))
        pending = checked.where(~within).drop("nearest")
        radius *= RADIUS_GROWTH
    assigned = functools.reduce(DataFrame.unionByName, found)
    return assigned.select("customer_id", "nearest.depot_id", F.col("nearest.km").alias("distance_km"))


def nearest_depot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest depot of every located customer."""
    return nearest_depot(read_table(spark, source_dir, "customer_locations"), read_table(spark, source_dir, "depots"))


# Reference SQL (DuckDB dialect) comparing every customer with every depot.
NEAREST_DEPOT_SQL = f"""
WITH located AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY located_at DESC, location_id DESC) AS rn
                 FROM customer_locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  WHERE rn = 1),
pairs AS (
  SELECT l.customer_id, d.depot_id,
         2 * {EARTH_RADIUS_MILES} * asin(least(1, sqrt(pow(sin((radians(d.latitude) - radians(l.latitude)) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(d.latitude)) * pow(sin((radians(d.longitude) - radians(l.longitude)) / 2), 2)))) * {KM_PER_MILE} AS km
  FROM located l, depots d WHERE d.latitude BETWEEN -90 AND 90 AND d.longitude BETWEEN -180 AND 180)
SELECT customer_id, depot_id, km AS distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY km, depot_id) AS rn FROM pairs) WHERE rn = 1
"""
