"""A job that dies part-way leaves readers on the last good state."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from tidemark.sources.lake import Lake

RUN = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)


def failing(df, column):
    """The same rows, but evaluating any row with a negative value fails."""
    return df.withColumn(column, F.when(F.col(column) < 0, F.raise_error(F.lit("boom"))).otherwise(F.col(column)))


def test_failed_publish_keeps_the_previous_snapshot(spark):
    lake = Lake.of(spark, tempfile.mkdtemp(prefix="lake-"))
    good = spark.range(10).withColumn("v", F.col("id"))
    lake.publish(good, "silver", "t")
    bad = failing(spark.range(10).withColumn("v", F.col("id") - 5), "v").repartition(3)
    with pytest.raises(Exception):
        lake.publish(bad, "silver", "t")
    current = lake.current("silver", "t")
    assert sorted(r.v for r in current.collect()) == list(range(10))


def test_readers_skip_a_snapshot_without_its_commit_marker(spark):
    import os

    lake = Lake.of(spark, tempfile.mkdtemp(prefix="lake-"))
    lake.publish(spark.range(3), "gold", "t")
    half = f"{lake.path('gold', 't')}/snapshot=99999999999999999999-half"
    spark.range(7).write.parquet(half)
    os.remove(f"{half}/_SUCCESS")
    assert lake.current("gold", "t").count() == 3
