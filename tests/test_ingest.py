"""The CSV and product-API loaders on made-up landed input."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.schemas import PRODUCT_FEED
from tidemark.sources.product_feed import parse_product_feed, typed_products

HEADER = "customer_id,first_name,last_name,email,phone,city,country,signup_date"

# Customer lines and API responses below are made up for the test.
CSV_LINES = [
    ("f1.csv", 1, "﻿" + HEADER + "\r"),
    ("f1.csv", 2, '1,Ann,Lee,ann@example.com,555,"Port, Town",NO,2024-01-31\r'),
    ("f1.csv", 3, '2,"Bo ""B""",Kim,,,Lima,PE,'),
    ("f1.csv", 4, ""),
    ("f1.csv", 5, ",Cy,Ng,c@example.com,1,X,US,2024-01-01"),
    ("f1.csv", 6, "x9,Cy,Ng,c@example.com,1,X,US,2024-01-01"),
    ("f1.csv", 7, "3,Di,Ox,d@example.com,1,X"),
    ("f1.csv", 8, "4,Ed,Po,e@example.com,1,X,US,2024/01/01"),
    ("f1.csv", 9, "5,Fa,Qu,f@example.com,1,X,US,2025-02-30"),
    ("f1.csv", 10, '6,"unterminated,Qu,f@example.com,1,X,US,2025-02-03'),
    ("f1.csv", 10, '6,"unterminated,Qu,f@example.com,1,X,US,2025-02-03'),
    ("f2.csv", 1, HEADER),
    ("f2.csv", 2, "7,  Gus ,Ray,g@example.com,,Rome,IT,"),
    ("f2.csv", 3, '8,Ann "A" Lee,x,e@example.com,,Rome,IT,'),
    ("f2.csv", 4, '9,"",Q,,,,,'),
]


def _body(**kw):
    doc = {"id": 1, "title": " Lamp ", "price": 12.345, "category": "home", "in_stock": True,
           "rating": {"rate": 4.5, "count": 10}, "updated_at": "2025-01-02T03:04:05Z"}
    doc.update(kw)
    return json.dumps({k: v for k, v in doc.items() if v is not ...})


FEED = [
    (1, dt.datetime(2025, 1, 1), "u", 200, _body()),
    (2, dt.datetime(2025, 1, 5), "u", 200, _body(price="7.5", category=..., updated_at="not a time")),
    (2, dt.datetime(2025, 1, 5), "u", 200, _body(price="7.5", category=..., updated_at="not a time")),
    (3, dt.datetime(2025, 1, 9), "u", 500, '{"error":"upstream"}'),
    (4, dt.datetime(2025, 1, 9), "u", 200, None),
    (5, dt.datetime(2025, 1, 9), "u", 200, _body(id=2)[:25]),
    (6, dt.datetime(2025, 1, 9), "u", 200, _body(id="3")),
    (7, dt.datetime(2025, 1, 9), "u", 200, _body(id=4.5)),
    (8, dt.datetime(2025, 1, 9), "u", 200, _body(id=5, price="n/a", title="Kästchen")),
    (9, dt.datetime(2025, 1, 9), "u", 200, "[" + _body(id=6) + "]"),
]


def test_product_feed_parsing(spark):
    feed = spark.createDataFrame(FEED, PRODUCT_FEED)
    parsed = parse_product_feed(feed)
    reasons = {r.response_id: r.reason for r in parsed.collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[8] is None
    assert reasons[3] == "http_status" and reasons[4] == "no_body"
    assert reasons[5] == "not_a_json_object" and reasons[9] == "not_a_json_object"
    assert reasons[6] == "id_not_integer" and reasons[7] == "id_not_integer"
    products = {r.product_id: r for r in typed_products(parsed).collect()}
    assert set(products) == {1, 5}
    one = products[1]
    assert one.response_id == 2 and one.price == Decimal("7.50") and one.category is None
    assert one.source_updated_at is None and one.title == " Lamp "
    five = products[5]
    assert five.price is None and five.title == "Kästchen" and five.rating_count == 10
    first = typed_products(parse_product_feed(feed.where("response_id = 1"))).first()
    assert first.price == Decimal("12.35") and first.source_updated_at == dt.datetime(2025, 1, 2, 3, 4, 5)


def test_product_feed_takes_one_object_and_exact_values(spark):
    # Made-up responses.
    bodies = [
        '{"id":1} x',
        '{"id":2}{"id":22}',
        _body(id=3, price="1.00499999999999", updated_at="12:30"),
        _body(id=4, updated_at="2025-01-02T03:04:05"),
        _body(id=5, updated_at="2025-01-02T03:04:05+02:00"),
        _body(id=6, updated_at="2025-01-02"),
    ]
    rows = [(i, dt.datetime(2025, 1, 1), "u", 200, body) for i, body in enumerate(bodies)]
    parsed = parse_product_feed(spark.createDataFrame(rows, PRODUCT_FEED))
    assert {r.response_id: r.reason for r in parsed.collect() if r.reason} == {0: "not_a_json_object", 1: "not_a_json_object"}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        unix = F.unix_timestamp("source_updated_at").alias("at")
        products = {r.product_id: r for r in typed_products(parsed).select("product_id", "price", unix).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = lambda *x: int(dt.datetime(*x, tzinfo=dt.timezone.utc).timestamp())
    assert products[3].price == Decimal("1.00") and products[3].at is None
    assert products[4].at == at(2025, 1, 2, 3, 4, 5) and products[5].at == at(2025, 1, 2, 1, 4, 5) and products[6].at == at(2025, 1, 2)


def test_read_csv_and_json_files_keep_bad_records(spark, scratch):
    from pyspark.sql import types as T

    from tidemark.sources.tables import read_csv_files, read_json_files

    csv_dir = f"{scratch}/csv-files"
    # Made-up customer rows for the test; the second has a non-numeric id.
    spark.createDataFrame([("id,name",), ("1,Ann",), ("x,Bo",)], "value string").coalesce(1).write.text(csv_dir)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    rows = {tuple(r) for r in read_csv_files(spark, csv_dir, schema).collect()}
    assert rows == {(None, "Bo", "x,Bo"), (1, "Ann", None)}
    json_dir = f"{scratch}/json-files"
    spark.createDataFrame([('{"id": 2, "name": "Cy"}',), ('{"id": 3,',)], "value string").coalesce(1).write.text(json_dir)
    got = sorted((r.id or 0, r._bad_record) for r in read_json_files(spark, json_dir, schema).collect())
    assert got == [(0, '{"id": 3,'), (2, None)]
