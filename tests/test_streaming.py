"""Streaming Silver tables equal their batch jobs; restarts lose and repeat
nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.builders import raw_items, raw_orders, ts
from tidemark.plans import silver
from tidemark.sources.lake import Lake
from tidemark.streaming.daily_sales import daily_sales, daily_sales_stream
from tidemark.streaming.upsert import dedup_stream, orders_stream, read_landing, stream_paths, upsert_stream
from tidemark.schemas import RAW_ORDER_ITEMS, RAW_ORDERS

D = dt.date

ORDER_ROWS = [
    (1, 1, D(2025, 1, 1), " pending", 10, ts(1), 1, 1),
    (2, 1, D(2025, 1, 2), "pending", 20, ts(2), 1, 2),
    (1, 1, D(2025, 1, 1), "completed", 10, ts(8), 2, 1),
    (2, 1, D(2025, 1, 3), "cancelled", 20, ts(9), 2, 2),
    (3, 2, D(2025, 1, 2), "pending", 5, ts(9), 2, 3),
    (1, 1, D(2025, 1, 1), "pending", 10, ts(1), 3, 1),
    (None, 2, D(2025, 1, 2), "pending", 5, ts(9), 3, 4),
]

ITEM_ROWS = [
    (10, 1, 7, 1, 2.5, 1, 1, 1),
    (11, 4, 7, 2, 1.0, 1, 2, 1),
    (12, 2, 8, 3, 4.0, 2, 1, 1),
    (10, 1, 7, 1, 2.5, 2, 2, 1),
    (13, 3, 8, 1, 9.0, 3, 1, 1),
    (12, 2, 8, 5, 4.0, 3, 2, 2),
]


def land(df, path, syncs):
    for s in syncs:
        df.where(F.get_json_object("_meta", "$.sync_id") == str(s)).write.mode("append").parquet(path)


def test_stream_job_goes_on_where_it_stopped(spark):
    landing = tempfile.mkdtemp(prefix="stream-") + "/landing"
    raw = raw_orders(spark, ORDER_ROWS)
    land(raw, landing, [1, 2])
    assert orders_stream(spark, landing).count() == 3
    lake, _, name = stream_paths(spark, "stg_orders", landing)
    batches = lake.loads("silver_stream", f"{name}_log")
    land(raw, landing, [3])
    final, batch = orders_stream(spark, landing), silver.clean_orders(raw)
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    assert lake.loads("silver_stream", f"{name}_log") == [*batches, len(batches)]


def test_orders_stream_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    lake = Lake.of(spark, f"{root}/lake")
    raw = raw_orders(spark, ORDER_ROWS)
    land(raw, f"{root}/landing", [1, 2])
    ck = f"{root}/ck"
    stream = lambda: read_landing(spark, f"{root}/landing", RAW_ORDERS, 1)
    first = upsert_stream(spark, stream(), silver.clean_orders, "order_id", "updated_at", lake, "o", ck)
    assert first.count() == 3
    land(raw, f"{root}/landing", [3])
    final = upsert_stream(spark, stream(), silver.clean_orders, "order_id", "updated_at", lake, "o", ck)
    batch = silver.clean_orders(raw)
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    assert {r.order_id: r.status for r in final.collect()}[1] == "COMPLETED"


def test_compacted_orders_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    lake = Lake.of(spark, f"{root}/lake")
    raw = raw_orders(spark, ORDER_ROWS)
    land(raw, f"{root}/landing", [1, 2, 3])
    stream = read_landing(spark, f"{root}/landing", RAW_ORDERS, 1)
    final = upsert_stream(spark, stream, silver.clean_orders, "order_id", "updated_at", lake, "o", f"{root}/ck", 2)
    assert lake.loads("silver_stream", "o_log_compacted")
    batch = silver.clean_orders(raw)
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_order_items_dedup_stream_lands_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    lake = Lake.of(spark, f"{root}/lake")
    raw = raw_items(spark, ITEM_ROWS)
    land(raw, f"{root}/landing", [1, 2, 3])
    out = dedup_stream(read_landing(spark, f"{root}/landing", RAW_ORDER_ITEMS, 1), lake, "items", f"{root}/ck")
    assert sorted(r.order_item_id for r in out.collect()) == [10, 11, 12, 13]


def test_daily_sales_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    lake = Lake.of(spark, f"{root}/lake")
    orders, items = raw_orders(spark, ORDER_ROWS), raw_items(spark, ITEM_ROWS)
    land(orders, f"{root}/orders", [2, 1, 3])
    land(items, f"{root}/items", [1, 2, 3])
    got = daily_sales_stream(spark, f"{root}/orders", f"{root}/items", lake, "d", f"{root}/ck")
    want = daily_sales(silver.clean_orders(orders), silver.clean_order_items(items))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert len(want.collect()) == 3


def test_daily_sales_stream_with_compaction_after_every_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    lake = Lake.of(spark, f"{root}/lake")
    orders, items = raw_orders(spark, ORDER_ROWS), raw_items(spark, ITEM_ROWS)
    land(orders, f"{root}/orders", [2, 1, 3])
    land(items, f"{root}/items", [1, 2, 3])
    got = daily_sales_stream(spark, f"{root}/orders", f"{root}/items", lake, "d", f"{root}/ck", compact_every=1)
    assert lake.loads("gold_stream", "d_orders_log_compacted")
    want = daily_sales(silver.clean_orders(orders), silver.clean_order_items(items))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_daily_sales_stream_moves_lines_with_a_new_order_date_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    lake = Lake.of(spark, f"{root}/lake")
    orders, items = raw_orders(spark, ORDER_ROWS), raw_items(spark, ITEM_ROWS)
    land(items, f"{root}/items", [1, 2, 3])
    land(orders, f"{root}/orders", [1])
    ck = f"{root}/ck"
    first = daily_sales_stream(spark, f"{root}/orders", f"{root}/items", lake, "d", ck)
    assert {r.date_key for r in first.collect()} == {20250101, 20250102}
    land(orders, f"{root}/orders", [2, 3])
    final = daily_sales_stream(spark, f"{root}/orders", f"{root}/items", lake, "d", ck)
    want = daily_sales(silver.clean_orders(orders), silver.clean_order_items(items))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))
    assert 20250103 in {r.date_key for r in final.collect()}


def test_daily_sales_stream_tells_versions_of_one_millisecond_apart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    newer, older = (ts(5) + dt.timedelta(microseconds=m) for m in (123_900, 123_100))
    orders = raw_orders(spark, [(1, 1, D(2025, 3, 2), "completed", 10, newer, 1, 1), (1, 1, D(2025, 3, 1), "pending", 10, older, 2, 1)])
    items = raw_items(spark, [(10, 1, 7, 1, 2.5, 1, 1, 1)])
    land(orders, f"{root}/orders", [1, 2])
    land(items, f"{root}/items", [1])
    got = daily_sales_stream(spark, f"{root}/orders", f"{root}/items", Lake.of(spark, f"{root}/lake"), "d", f"{root}/ck")
    assert [r.date_key for r in got.collect()] == [20250302]
