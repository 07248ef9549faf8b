"""Connected components and staged tables."""

import os
import random

import pytest

from tidemark.operators.components import connected_components
from tidemark.sources.staging import drop, drop_staged, stage


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


@pytest.mark.parametrize("kind", ["chain", "hub", "random", "empty"])
def test_components_equal_union_find(spark, kind):
    draw = random.Random(3)
    links = {
        "chain": [(i, i + 1) for i in range(60)],
        "hub": [(50, i) for i in range(100)],
        "random": [(draw.randrange(200), draw.randrange(200)) for _ in range(90)] + [(None, 1), (5, 5), (7, None)],
        "empty": [],
    }[kind]
    got = connected_components(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect()
    assert {r.node: r.component for r in got} == expected(links) and len(got) == len(expected(links))


def test_staged_tables_hold_their_rows_until_dropped(spark):
    staged = stage(spark.range(5))
    assert staged.count() == 5
    drop_staged(spark)
    with pytest.raises(Exception, match="FILE_NOT_EXIST|FileNotFound|does not exist"):
        staged.collect()


def test_one_staged_table_is_dropped_alone(spark):
    first, second = stage(spark.range(5)), stage(spark.range(7))
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    drop(first)
    assert not os.path.exists(folder) and second.count() == 7
