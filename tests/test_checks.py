"""Each data test with a passing and a failing input built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import checks as C
from tidemark.operators.suite import Check, summarize, threshold


def n(df):
    return df.count()


def test_unique_and_not_null(spark):
    ok = spark.createDataFrame([(1,), (2,), (None,), (None,)], "id int")
    bad = spark.createDataFrame([(1,), (1,), (2,)], "id int")
    assert n(C.check_unique(ok, "id")) == 0
    assert [tuple(r) for r in C.check_unique(bad, "id").collect()] == [(1, 2)]
    assert n(C.check_not_null(ok, "id")) == 2 and n(C.check_not_null(bad, "id")) == 0


def test_relationships(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "pid int")
    assert [r.pid for r in C.check_relationships(child, "pid", parent, "id").collect()] == [4]
    filtered = C.check_relationships_where(child, "pid", parent, "id", from_condition=F.col("pid") != 4)
    assert n(filtered) == 0


def test_accepted_and_not_accepted_values(spark):
    df = spark.createDataFrame([("A",), ("B",), ("X",), ("X",), (None,)], "v string")
    assert [tuple(r) for r in C.check_accepted_values(df, "v", ["A", "B"]).collect()] == [("X", 2)]
    assert n(C.check_accepted_values(df, "v", ["A", "B", "X"])) == 0
    assert [tuple(r) for r in C.check_not_accepted_values(df, "v", ["X"]).collect()] == [("X", 2)]
    assert n(C.check_not_accepted_values(df, "v", ["Z"])) == 0


def test_expression_is_true_null_passes(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "q int")
    assert [r.q for r in C.check_expression_is_true(df, "q > 0").collect()] == [0]


def test_unique_combination_nulls_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (None, "a")], "m int, p string")
    assert [tuple(r) for r in C.check_unique_combination(df, ["m", "p"]).collect()] == [(None, "a", 2)]


def test_at_least_one(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("b", None)], "field string, value int")
    assert [tuple(r) for r in C.check_at_least_one(df, "value", ["field"]).collect()] == [("b", 2)]
    empty = spark.createDataFrame([], "value int")
    assert n(C.check_at_least_one(empty, "value")) == 1


def test_not_constant(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None), (None, 5)], "g string, v int"
    )
    rows = {(r.g, r.v, r.rows) for r in C.check_not_constant(df, "v", ["g"]).collect()}
    assert rows == {(None, 5, 1), ("a", 1, 2)}


def test_not_empty_string(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (None,), ("x",)], "s string")
    assert n(C.check_not_empty_string(df, "s")) == 2
    assert n(C.check_not_empty_string(df, "s", trim_whitespace=False)) == 1


def test_not_null_proportion_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(i if i < 5 else None, i if i < 9 else None) for i in range(10)], "p5 int, p9 int")
    assert n(C.check_not_null_proportion(df, "p5", 0.5)) == 0
    assert n(C.check_not_null_proportion(df, "p9", 0.9, 0.9)) == 0
    assert n(C.check_not_null_proportion(df, "p5", 0.51)) == 1


def test_accepted_range(spark):
    df = spark.createDataFrame([(-1,), (11,), (None,), (5,)], "id int")
    assert n(C.check_accepted_range(df, "id", -1, 11)) == 0
    assert n(C.check_accepted_range(df, "id", -1, 11, inclusive=False)) == 2
    assert n(C.check_accepted_range(df, "id", min_value=0)) == 1


def test_columns_equal(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "a int, e int")
    assert n(C.check_columns_equal(df, "a", "e")) == 1
    assert n(C.check_columns_equal(df, "a", "e", null_safe=True)) == 2


def test_recency(spark):
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    fresh = spark.createDataFrame([(dt.datetime(2026, 6, 30),)], "t timestamp")
    row = C.check_recency(fresh, "t", "day", 2, as_of).first()
    assert row.failed is False
    stale = spark.createDataFrame([(dt.datetime(2026, 6, 1),)], "t timestamp")
    assert C.check_recency(stale, "t", "day", 2, as_of).first().failed is True
    empty = spark.createDataFrame([], "t timestamp")
    assert C.check_recency(empty, "t", "day", 2, as_of).first().failed is True


def test_equal_rowcount_and_fewer_rows_than(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "g int")
    b = spark.createDataFrame([(1,), (2,), (3,), (None,)], "g int")
    diff = {tuple(r) for r in C.check_equal_rowcount(a, b, ["g"]).collect()}
    assert diff == {(1, 2, 1, 1), (3, 0, 1, 1)}
    assert n(C.check_equal_rowcount(a, a, ["g"])) == 0
    three = spark.createDataFrame([(1,), (2,), (3,)], "g int")
    assert C.check_fewer_rows_than(three, a).first().failures == 0
    assert C.check_fewer_rows_than(a, a).first().failures == 1
    assert C.check_fewer_rows_than(a, three).first().failures == 1


def test_equality_with_precision(spark):
    a = spark.createDataFrame([("1", 1.00000001), ("2", 2.0), ("2", 2.0)], "id string, f double")
    b = spark.createDataFrame([("1", 1.00000002), ("2", 2.0)], "id string, f double")
    assert n(C.check_equality(a, b, precision=4)) == 0
    assert n(C.check_equality(a, b, precision=8)) == 2
    c = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(ValueError):
        C.check_equality(a, c)


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "w int")
    out = sorted(tuple(r) for r in C.check_cardinality_equality(a, "v", b, "w").collect())
    assert out == [("compare", 1, 1), ("compare", 2, 2), ("model", 1, 2), ("model", 2, 1)]
    assert n(C.check_cardinality_equality(a, "v", a, "v")) == 0


def test_sequential_values(spark):
    df = spark.createDataFrame([("a", 2), ("a", 4), ("a", 6), ("b", 1), ("b", 3), ("b", 3)], "g string, v int")
    assert n(C.check_sequential_values(df, "v", 2, group_by=["g"])) == 1
    assert n(C.check_sequential_values(df, "v", 2)) > 0
    times = spark.createDataFrame([(dt.datetime(2024, 1, d),) for d in (1, 2, 3, 5)], "t timestamp")
    assert [r.t.day for r in C.check_sequential_values(times, "t", 1, datepart="day").collect()] == [5]


def test_mutually_exclusive_ranges(spark):
    d = dt.date
    gaps = spark.createDataFrame(
        [(1, d(2020, 1, 1), d(2020, 2, 1)), (1, d(2020, 3, 1), d(2999, 12, 31)), (2, d(2020, 1, 1), d(2020, 1, 1))],
        "sub int, lo date, hi date",
    )
    assert n(C.check_mutually_exclusive_ranges(gaps, "lo", "hi", ["sub"], zero_length_range_allowed=True)) == 0
    assert n(C.check_mutually_exclusive_ranges(gaps, "lo", "hi", ["sub"])) == 1
    assert n(C.check_mutually_exclusive_ranges(gaps, "lo", "hi", ["sub"], gaps="not_allowed", zero_length_range_allowed=True)) == 1
    overlap = spark.createDataFrame([(d(2020, 1, 1), d(2020, 2, 1)), (d(2020, 1, 15), d(2020, 3, 1)), (None, d(2020, 4, 1))], "lo date, hi date")
    assert n(C.check_mutually_exclusive_ranges(overlap, "lo", "hi")) == 2


def test_suite_thresholds(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    checks = [
        Check("unique_id", C.check_unique(df, "id")),
        Check("not_null_id", C.check_not_null(df, "id"), severity="warn"),
        Check("lenient", C.check_not_null(df, "id"), warn_if=">5", error_if=">10"),
    ]
    rows = {r.check_name: (r.failures, r.should_warn, r.should_error) for r in summarize(checks).collect()}
    assert rows == {"unique_id": (1, True, True), "not_null_id": (1, True, False), "lenient": (1, False, False)}
    assert threshold("<1") is not None
    with pytest.raises(ValueError):
        threshold("about 3")
