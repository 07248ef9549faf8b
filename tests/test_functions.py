"""Column functions on rows built here, including NULLs and edge cases."""

import pytest

from tidemark.functions import (
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    title_case,
    trim_spaces,
    url_host,
    url_parameter,
    url_path,
)


def test_surrogate_key_known_values(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string")
    keys = [r[0] for r in df.select(surrogate_key("c1", "c2", "c3")).collect()]
    assert keys == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_surrogate_key_of_an_id_is_md5_of_its_text(spark):
    df = spark.createDataFrame([(12,), (None,)], "id bigint")
    keys = [r[0] for r in df.select(surrogate_key("id")).collect()]
    import hashlib

    assert keys == [hashlib.md5(b"12").hexdigest(), hashlib.md5(b"_dbt_utils_surrogate_key_null_").hexdigest()]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (None, None, 2)], "a int, b int, c int")
    rows = df.select(safe_add("a", "b", "c").alias("s"), safe_subtract("a", "b", "c").alias("d")).collect()
    assert [(r.s, r.d) for r in rows] == [(4, -2), (0, 0), (2, -2)]
    ratios = spark.createDataFrame([(6, 0), (0, 5), (6, None)], "n int, d int").select(safe_divide("n", "d")).collect()
    assert [r[0] for r in ratios] == [None, 0.0, None]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km = df.select(haversine_distance("a", "b", "c", "d", unit="km")).first()[0]
    assert round(km) == 430


def test_haversine_antipodes_and_nulls(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    rows = df.select(haversine_distance("a", "b", "c", "d")).collect()
    assert rows[0][0] == pytest.approx(3961 * 3.141592653589793)
    assert rows[1][0] is None


def test_haversine_rejects_unknown_unit():
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", unit="ft")


def test_trim_keeps_tabs_and_title_case_splits_on_spaces(spark):
    df = spark.createDataFrame([("\tnew york  ",), ("  LOS  angeles",), (None,)], "s string")
    rows = df.select(trim_spaces("s").alias("t"), title_case(trim_spaces("s")).alias("c")).collect()
    assert [(r.t, r.c) for r in rows] == [("\tnew york", "\tnew York"), ("LOS  angeles", "Los  Angeles"), (None, None)]


URLS = [
    ("https://www.example.com/path/a?x=1&category=toys#frag", "www.example.com", "path/a", "toys#frag"),
    ("android-app://com.example.app/path", "com.example.app", "/com.example.app/path", None),
    ("example.com:8080/p/?q=1", "example.com:8080", "p/", None),
    ("example.com?q=1", "example.com", "", None),
    ("example.com", "example.com", "example.com", None),
    ("http://h/x?subcategory=a&category=b", "h", "x", "a"),
    ("http://h/x?category=&y=1", "h", "x", None),
    (None, None, None, None),
]


@pytest.mark.parametrize("url,host,path,category", URLS)
def test_url_pieces(spark, url, host, path, category):
    df = spark.createDataFrame([(url,)], "u string")
    row = df.select(url_host("u"), url_path("u"), url_parameter("u", "category")).first()
    assert tuple(row) == (host, path, category)
