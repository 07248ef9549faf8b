"""Table operators on rows built here, checked against hand-worked or
brute-force results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.dedup import deduplicate, latest_per_key
from tidemark.operators.generate import date_spine, generate_series
from tidemark.operators.ordering import global_row_number, with_neighbour
from tidemark.operators.reshape import (
    blank_to_null,
    column_values,
    histogram,
    pivot,
    select_star,
    union_relations,
    unpivot,
)


def test_deduplicate_keeps_newest_version(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 2), (2, "c", 1), (None, "d", 5), (None, "e", 6)], "user_id int, event string, version int"
    )
    out = deduplicate(df, "user_id", [F.col("version").desc()]).orderBy("event").collect()
    assert [(r.user_id, r.event) for r in out] == [(1, "b"), (2, "c"), (None, "e")]
    latest = latest_per_key(df, "user_id", "version").orderBy("user_id").collect()
    assert [r.event for r in latest] == ["b", "c"]


def test_deduplicate_plan_limits_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    plan = deduplicate(df, "k", [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_pivot_counts_misses_as_else_value(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("L", "blue's")], "size string, color string")
    out = pivot(df, ["size"], "color", ["red", "blue's"]).orderBy("size").collect()
    assert [tuple(r) for r in out] == [("L", 0, 1), ("M", 1, 0), ("S", 1, 0)]


def test_unpivot_keeps_nulls_and_casts_to_text(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "active", None, True), (2, dt.date(2024, 1, 2), "churned", "b", False)],
        "customer_id int, created_at date, status string, segment string, is_updated boolean",
    )
    out = unpivot(df, exclude=["customer_id", "created_at"], field_name="prop", value_name="val")
    rows = sorted(tuple(r) for r in out.select("customer_id", "prop", "val").collect())
    assert len(rows) == 6
    assert (1, "segment", None) in rows and (2, "is_updated", "false") in rows


def test_histogram_buckets(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,), (None,), (600000.0,)], "amount double")
    out = dict(histogram(df, "amount", 200000, 600000, 4).select("bucket", "__rows").collect())
    assert out == {0: 1, 3: 1, 5: 2, None: 1}


def test_union_relations_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 3)], "ID int, favorite_color string, favorite_number int")
    out = union_relations([a, b], ["a", "b"])
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("a", 1, "x", "7", None), ("b", 2, None, "3", "red")]
    with pytest.raises(ValueError):
        union_relations([a, b], ["a", "b"], include=["id"], exclude=["name"])


def test_select_star_and_blank_to_null(spark):
    df = spark.createDataFrame([("", "  ", "\t", None)], "Field_1 string, field_2 string, field_3 string, f4 string")
    assert select_star(df, ["field_1"], prefix="p_", suffix="_s").columns == ["p_field_2_s", "p_field_3_s", "p_f4_s"]
    assert select_star(df, ["FIELD_1"], rename={"f4": "four"}, prefix="x_").columns == ["x_field_2", "x_field_3", "four"]
    assert tuple(blank_to_null(df).first()) == (None, "  ", "\t", None)


def test_column_values_order_and_position(spark):
    rows = [("g",)] * 5 + [(c,) for c in "fedcba"] + [(None,)]
    df = spark.createDataFrame(rows, "field string")
    out = [tuple(r) for r in column_values(df, "field").orderBy("position").collect()]
    assert out[0] == ("g", 5, 1)
    assert [r[0] for r in out[1:]] == ["a", "b", "c", "d", "e", "f", None]
    top = column_values(df, "field", max_records=2).collect()
    assert sorted(r.position for r in top) == [1, 2]


def test_date_spine_excludes_end(spark):
    bounds = spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(2018, 1, 10))], "start date, end date")
    days = [r[0] for r in date_spine(bounds, "day").collect()]
    assert len(days) == 9 and days[0] == dt.date(2018, 1, 1) and days[-1] == dt.date(2018, 1, 9)
    months = spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(2018, 4, 1))], "start date, end date")
    assert [r[0].month for r in date_spine(months, "month").collect()] == [1, 2, 3]


def test_date_spine_empty_range_is_an_error(spark):
    bounds = spark.createDataFrame([(dt.date(2018, 1, 10), dt.date(2018, 1, 10))], "start date, end date")
    with pytest.raises(Exception):
        date_spine(bounds, "day").collect()


def test_generate_series(spark):
    assert [r[0] for r in generate_series(spark, 5).collect()] == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        generate_series(spark, 0)


def test_global_row_number_matches_sorting(spark):
    rng = random.Random(7)
    data = [(rng.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(data, "k int, v int").repartition(7)
    out = global_row_number(df, [F.col("k").asc(), F.col("v").desc()], "rn").collect()
    expected = {v: i + 1 for i, (k, v) in enumerate(sorted(data, key=lambda t: (t[0], -t[1])))}
    assert {r.v: r.rn for r in out} == expected


def test_global_row_number_across_many_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rng = random.Random(5)
        data = [(rng.randint(0, 300), i) for i in range(20000)]
        df = spark.createDataFrame(data, "k int, v int").repartition(9)
        out = global_row_number(df, [F.col("k").asc(), F.col("v").asc()], "rn")
        assert out.rdd.getNumPartitions() > 1
        assert {r.v: r.rn for r in out.collect()} == {v: i + 1 for i, (k, v) in enumerate(sorted(data))}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("offset", [1, -1])
def test_with_neighbour_across_many_range_partitions(spark, offset):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rng = random.Random(17)
        data = list({(rng.choice([None, 1, 2, 3, 4]), rng.randint(0, 50000)) for _ in range(6000)})
        df = spark.createDataFrame(data, "g int, v int").repartition(5)
        out = with_neighbour(df, ["g"], [F.col("v").asc()], {"v": "nv"}, offset).collect()
        got = {(r.g, r.v): r.nv for r in out}
        assert len(got) == len(data)
        for g in {g for g, _ in data}:
            vals = sorted(v for gg, v in data if gg == g)
            for i, v in enumerate(vals):
                j = i - offset
                assert got[(g, v)] == (vals[j] if 0 <= j < len(vals) else None)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_with_neighbour_matches_brute_force(spark):
    rng = random.Random(11)
    data = [(rng.choice([None, 1, 2, 3]), rng.randint(0, 1000)) for _ in range(300)]
    data = list({(g, v) for g, v in data})
    df = spark.createDataFrame(data, "g int, v int")
    out = with_neighbour(df, ["g"], [F.col("v").asc()], {"v": "prev_v"}, 1).collect()
    got = {(r.g, r.v): r.prev_v for r in out}
    for g in {g for g, _ in data}:
        vals = sorted(v for gg, v in data if gg == g)
        for i, v in enumerate(vals):
            assert got[(g, v)] == (vals[i - 1] if i else None)


def test_date_spine_other_periods(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 7, 1))], "start date, end date")
    assert [r[0].month for r in date_spine(bounds, "quarter").collect()] == [1, 4]
    assert len(date_spine(bounds, "week").collect()) == 26
    hours = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 2, 1, 30))], "start timestamp, end timestamp"
    )
    assert [r[0].hour for r in date_spine(hours, "hour").collect()] == [22, 23, 0, 1]
    with pytest.raises(ValueError):
        date_spine(bounds, "fortnight")


def test_pivot_options(spark):
    df = spark.createDataFrame([("S", 1), ("S", 1), ("M", 3), ("L", 5)], "size string, n int")
    out = pivot(df.withColumn("k", F.lit(1)), ["k"], "n", ["2"], cmp=">", agg="sum", prefix="over_")
    assert out.columns == ["k", "over_2"] and out.first()["over_2"] == 2
    distinct = pivot(df.withColumn("k", F.lit(1)), ["k"], "size", ["S"], agg="count", distinct=True, then_value=1, else_value=0)
    assert distinct.first()["S"] == 2


def test_union_relations_where_override_and_include(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string")
    b = spark.createDataFrame([(3, "z")], "id int, name string")
    out = union_relations([a, b], ["a", "b"], column_override={"id": "bigint"}, include=["id"], where="id > 1")
    assert out.columns == ["_source_relation", "id"] and dict(out.dtypes)["id"] == "bigint"
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2), ("b", 3)]


def test_unpivot_remove_and_legacy_keys(spark):
    from tidemark.functions import surrogate_key

    df = spark.createDataFrame([(1, "a", 2.5, True)], "id int, s string, d double, b boolean")
    rows = sorted(tuple(r) for r in unpivot(df, exclude=["id"], remove=["d"]).collect())
    assert rows == [(1, "b", "true"), (1, "s", "a")]
    keys = spark.createDataFrame([("a", None)], "x string, y string").select(
        surrogate_key("x", "y", legacy_nulls=True).alias("k")
    )
    import hashlib

    assert keys.first().k == hashlib.md5(b"a-").hexdigest()
