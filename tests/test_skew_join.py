"""Salted joins return exactly the rows of the plain join."""

import random

import pytest

from tidemark.operators.skew import salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    rng = random.Random(9)
    big = [(3 if i % 3 == 0 else rng.randint(0, 40), i, rng.randint(0, 9)) for i in range(3000)]
    big += [(None, 5000, 1), (999, 5001, 2), (3, 0, 0)]
    small = [(k, f"name{k}") for k in range(0, 30)] + [(None, "nobody")]
    left = spark.createDataFrame(big, "k int, id int, v int")
    right = spark.createDataFrame(small, "k int, name string")
    got = salted_join(left, right, "k", how, buckets=8)
    want = left.join(right, "k", how)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.columns == want.columns


def test_salted_join_rejects_other_join_types(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        salted_join(df, df, "k", "full")
