"""Queries on a few rows each, against results worked out by hand."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import clean_world, load, money, raw_items, raw_orders, ts
from tidemark.operators.reshape import column_values
from tidemark.plans import bronze_audit, delivery, maintenance, products, quality, silver
from tidemark.schemas import CUSTOMER_LOCATIONS, DEPOTS, ORDER_ITEM_EDITS, RAW_CUSTOMERS, RAW_PRODUCTS
from tidemark.sources.lake import lake_root

D = dt.date


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def raw_customers(spark, people):
    """people: (customer_id, first, last, email, city, country, updated_at, sync, minute); addresses are made up."""
    data = [(i, f, la, e, None, ci, co, D(2024, 1, 1), u, *load(s, m)) for i, f, la, e, ci, co, u, s, m in people]
    return spark.createDataFrame(data, RAW_CUSTOMERS.schema)


def orders(spark, *found):
    """found: (order_id, customer_id, order_date, status, total)."""
    return raw_orders(spark, [(o, c, d, s, t, ts(0), 1, n) for n, (o, c, d, s, t) in enumerate(found)])


def test_rows_behind_an_earlier_sync_of_their_generation_are_late(spark):
    world = clean_world(spark)
    world["raw_order_items"] = raw_items(
        spark,
        [
            (10, 1, 1, 1, 1, 1, 0, 1),
            (9, 1, 1, 1, 1, 2, 0, 1),
            (9, 1, 1, 1, 1, 2, 0, 1),
            (10, 1, 1, 1, 1, 2, 1, 1),
            (5, 1, 1, 1, 1, 3, 0, 2),
        ],
    )
    assert rows(bronze_audit.late_row_report(world)) == [("raw_order_items", 2, 1, 2, 3)]


def test_source_constraints_count_every_violation(spark):
    world = clean_world(spark)
    assert {r.violations for r in quality.source_constraint_audit(world).collect()} == {0}
    day = D(2025, 1, 1)
    world["raw_orders"] = world["raw_orders"].union(orders(spark, (102, 77, day, "pending", 1), (103, 77, day, "pending", 1), (104, None, day, "pending", 1), (None, 1, day, "x", 1)))
    world["raw_order_items"] = world["raw_order_items"].union(
        raw_items(spark, [(1, 900, 10, 0, 1, 1, 1, 1), (2, None, 99, -1, 1, 1, 1, 1), (3, 100, 99, 1, 1, 1, 1, 1), (4, 100, None, 1, 1, 1, 1, 1)])
    )
    found = {r.constraint_name: r.violations for r in quality.source_constraint_audit(world).collect() if r.violations}
    assert found == {
        "orders_id_not_null": 1, "orders_customer_not_null": 1, "orders_customer_fk": 2, "order_items_order_not_null": 1,
        "order_items_product_not_null": 1, "order_items_quantity_positive": 2, "order_items_order_fk": 1, "order_items_product_fk": 2,
    }
    nothing = {name: df.limit(0) for name, df in world.items()}
    assert {r.violations for r in quality.source_constraint_audit(nothing).collect()} == {0}


def test_pairs_count_orders_and_not_lines(spark):
    baskets = {1: [10, 11, 11], 2: [10, 11], 3: [10], 4: [12, 10], 5: [None, 11]}
    lines = [(n, o, p, 1, 1, 1, n, 1) for n, (o, p) in enumerate((o, p) for o, held in baskets.items() for p in held)]
    assert rows(products.products_bought_together(raw_items(spark, lines))) == [(10, 11, 2, 4, 3, 2 * 5 / 12), (10, 12, 1, 4, 1, 1 * 5 / 4)]


def test_price_variance_takes_the_last_price_of_the_order_date(spark):
    prices = [(20, ts(0)), (22, ts(1, 23)), (30, ts(2))]
    catalog = spark.createDataFrame([(10, "Lamp", "c", "b", money(p), True, at, *load(1, n)) for n, (p, at) in enumerate(prices)], RAW_PRODUCTS.schema)
    clean = silver.clean_orders(orders(spark, (1, 1, D(2025, 1, 2), "x", 1), (2, 1, D(2024, 12, 31), "x", 1)))
    lines = raw_items(spark, [(1, 1, 10, 3, "21.996", 1, 1, 1), (2, 1, 10, 3, 20, 1, 2, 1), (2, 1, 10, 3, 20, 1, 2, 1), (3, 2, 10, 1, 1, 1, 3, 1), (4, 9, 10, 1, 1, 1, 4, 1)])
    found = products.price_variance(lines, clean, catalog)
    assert rows(found, "order_item_id", "catalog_price", "variance") == [(2, Decimal(22), Decimal(-6))]


def test_newer_feed_rows_change_the_catalog_and_keep_its_missing_values(spark):
    known = [(i, f"Old {i}", "Lighting", "Lux", Decimal(5), True, ts(5)) for i in (1, 2, 3)]
    catalog = spark.createDataFrame(known, silver.STG_PRODUCTS)
    feed = spark.createDataFrame(
        [(1, " New ", None, "", Decimal(6), None, ts(6), ts(9)), (2, "Same time", None, None, None, None, ts(5), ts(9)), (4, "Added", "desk lamps", None, None, None, None, ts(9))],
        "product_id long, title string, category string, brand string, price decimal(10,2), in_stock boolean, source_updated_at timestamp, fetched_at timestamp",
    )
    once = products.refresh_product_catalog(catalog, feed)
    want = [
        (1, "New", "Lighting", "", Decimal(6), True, "feed"), (2, "Old 2", "Lighting", "Lux", Decimal(5), True, "catalog"),
        (3, "Old 3", "Lighting", "Lux", Decimal(5), True, "catalog"), (4, "Added", "Desk Lamps", None, None, None, "feed"),
    ]
    assert rows(once.drop("updated_at")) == want
    again = products.refresh_product_catalog(once.drop("source"), feed)
    assert rows(again.drop("source")) == rows(once.drop("source"))


def test_last_edit_decides_about_a_line(spark):
    landed = raw_items(spark, [(1, 1, 10, 1, 5, 1, 1, 1), (1, 1, 10, 2, 5, 2, 1, 1), (2, 1, 10, 1, 5, 1, 2, 1), (3, 1, 10, 1, 5, 1, 3, 1)])
    edits = spark.createDataFrame(
        [
            (1, ts(1), False, 2, 1, 10, 7, money(5)), (2, ts(1), False, 2, 1, None, 8, money("5.005")),
            (3, ts(2), False, 3, 1, 10, 9, money(5)), (4, ts(3), True, 3, None, None, None, None), (5, ts(1), False, 4, 2, 11, 1, money(1)),
        ],
        ORDER_ITEM_EDITS,
    )
    corrected = maintenance.apply_order_item_edits(landed, edits.union(edits))
    assert rows(corrected.drop("edited_at")) == [(1, 1, 10, 2, Decimal(5)), (2, 1, None, 8, Decimal("5.01")), (4, 2, 11, 1, Decimal(1))]


def test_nearest_depot_across_the_date_line_and_far_away(spark):
    depots = [(1, "A", 10.0, 179.9), (2, "B", 10.0, 170.0), (3, "B", 10.0, 179.9), (4, "C", 91.0, 0.0), (5, "C", None, 0.0), (6, "N", 89.0, 0.0)]
    found = [(1, 1, 10.0, -179.9), (2, 2, 10.0, -179.9), (3, 2, 10.0, 170.0), (4, 3, float("nan"), 1.0), (5, 4, -80.0, 20.0), (6, 5, 89.5, 180.0)]
    located = spark.createDataFrame([(i, c, la, lo, ts(0)) for i, c, la, lo in found], CUSTOMER_LOCATIONS)
    table = spark.createDataFrame(depots, DEPOTS)
    assert {r.customer_id: r.depot_id for r in delivery.nearest_depot(located, table).collect()} == {1: 1, 2: 2, 4: 2, 5: 6}
    assert delivery.nearest_depot(located, table.limit(0)).count() == 0


def test_column_values_in_another_order_and_with_defaults(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",)], "field string")
    assert [r.value for r in column_values(df, "field", order_by=[F.col("value")]).orderBy("position").collect()] == ["a", "b"]
    assert rows(column_values(df.limit(0), "field", default=["x", "y"])) == [("x", 0, 1), ("y", 0, 2)]
    assert rows(column_values(df, "field", default=["x"])) == [("a", 1, 2), ("b", 2, 1)]


def test_cluster_without_shared_folder_is_refused():
    def session(master, **conf):
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    default = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    with pytest.warns(UserWarning, match="share"):
        assert lake_root(session("yarn", **default)) == "file:/home/me/spark-warehouse/tidemark"
    assert lake_root(session("local[4]", **default)).endswith("/spark-warehouse/tidemark")
    assert lake_root(session("yarn", **{"spark.sql.warehouse.dir": "hdfs:///warehouse"})) == "hdfs:///warehouse/tidemark"
    assert lake_root(session("yarn", **default, **{"spark.tidemark.lake.dir": "/shared/lake"})) == "/shared/lake"
