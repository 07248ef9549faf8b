"""Difference ranges and running sums against plain Python."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ordering import running_sums
from tidemark.plans.differences import difference_ranges, differing_rows

COLUMNS = "id bigint, a string, b string, n bigint"


def _plain(old, new):
    kinds = []
    for i in sorted(old.keys() | new.keys()):
        kind = "missing" if i not in old else "extra" if i not in new else "changed" if old[i] != new[i] else "equal"
        kinds.append((kind, i, (new[i][2] or 0 if i in new else 0) - (old[i][2] or 0 if i in old else 0)))
    runs = [(kind, list(rows)) for kind, rows in itertools.groupby(kinds, key=lambda k: k[0])]
    return sorted((rows[0][1], rows[-1][1], kind, len(rows), sum(r[2] for r in rows)) for kind, rows in runs if kind != "equal")


@pytest.mark.parametrize("seed, edits", [(1, 0), (2, 3), (3, 60), (4, 400)])
def test_ranges_equal_plain_python(spark, seed, edits):
    draw = random.Random(seed)
    row = lambda: (draw.choice(["x", None]), draw.choice(["x", None]), draw.choice([1, 2, None]))
    old = {i: row() for i in draw.sample(range(-300, 900), 700)}
    new = dict(old)
    for i in draw.choices(range(-320, 920), k=edits):
        new.pop(i, None) if draw.random() < 0.4 else new.update({i: row()})
    sides = [spark.createDataFrame([(i, *values) for i, values in side.items()], COLUMNS).repartition(3) for side in (old, new)]
    assert sorted(tuple(r) for r in difference_ranges(*sides, "id", ["a", "b", "n"], "n", block_ids=16).collect()) == _plain(old, new)


def test_only_blocks_that_differ_are_compared(spark):
    old = spark.range(10_000).select("id", F.lit("x").alias("a"))
    new = old.withColumn("a", F.when(F.col("id") == 5000, "y").otherwise(F.col("a")))
    rows = differing_rows(old, new, "id", ["a"], block_ids=100)
    assert rows.where("old is not null").count() == 100 and rows.where("difference = 'changed'").count() == 1


def test_an_empty_load_is_missing_or_extra_as_a_whole(spark):
    some = spark.createDataFrame([(1, "x", "x", 2), (7, "x", "x", 3)], COLUMNS)
    for sides, kind, change in (((some, some.limit(0)), "extra", -5), ((some.limit(0), some), "missing", 5)):
        assert [tuple(r) for r in difference_ranges(*sides, "id", ["a", "n"], "n").collect()] == [(1, 7, kind, 2, change)]


def test_running_sums_cross_partitions(spark):
    rows = [(i, i % 7 if i % 5 else None, -i) for i in range(500)]
    random.Random(1).shuffle(rows)
    got = running_sums(spark.createDataFrame(rows, "i int, x int, y int"), [F.col("i")], {"sx": "x", "sy": "y"}).orderBy("i").collect()
    x = y = 0
    for r in got:
        x, y = x + (r["x"] or 0), y + r["y"]
        assert (r["sx"], r["sy"]) == (x, y)
