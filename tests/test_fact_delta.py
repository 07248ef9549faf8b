"""The refreshed sales fact equals a full rebuild, and months without changes keep their files."""

import datetime as dt

from tests.builders import load, money, raw_items, raw_orders, ts
from tidemark.plans import fact_delta, gold, silver
from tidemark.plans.gold import GOLD_LAYER
from tidemark.schemas import FACT_SALES, RAW_PAYMENTS
from tidemark.sources.lake import Lake
from tidemark.sources.parts import part_folders

D = dt.date
SINCE = load(9)[1].replace(tzinfo=dt.timezone.utc)


def _raw(spark, orders, items, payments):
    pays = [(i, o, "CARD", money(1), s, D(2025, 1, 2), u, *load(sy)) for i, o, s, u, sy in payments]
    return {"raw_orders": raw_orders(spark, orders), "raw_order_items": raw_items(spark, items), "raw_payments": spark.createDataFrame(pays, RAW_PAYMENTS.schema)}


def _rebuilt(raw):
    return gold.build_fact_sales(silver.clean_order_items(raw["raw_order_items"]), silver.clean_orders(raw["raw_orders"]), silver.clean_payments(raw["raw_payments"]))


def test_refresh_equals_a_rebuild_and_leaves_other_months(spark, scratch):
    raw = _raw(
        spark,
        [(o, 1, D(2025, o, 1), "pending", 5, ts(1), 1, o) for o in range(1, 8)]
        # Landed later: order 1 moves to another month, order 8 is new.
        + [(1, 1, D(2025, 9, 1), "completed", 5, ts(2), 9, 1), (8, 2, D(2025, 8, 1), "pending", 5, ts(2), 9, 8)],
        [(10 * o, o, 3, 1, 5, 1, o, 1) for o in range(1, 8)]
        # Line 20 loses its order, line 30 goes from order 3 to order 4, line 80 waits for its order, line 61 is new.
        + [(20, None, 3, 1, 5, 9, 20, 1), (30, 4, 3, 1, 5, 9, 30, 1), (80, 8, 3, 2, 5, 1, 80, 1), (61, 6, 3, 1, 7, 9, 61, 1)]
        # Landed again as it was.
        + [(70, 7, 3, 1, 5, 9, 70, 1)],
        # The payment of order 5 turns out to belong to order 6.
        [(1, 5, "paid", ts(1), 1), (1, 6, "paid", ts(2), 9)],
    )
    lake = Lake.of(spark, f"{scratch}/fact-delta")
    fact_delta.store_fact_sales(lake, _rebuilt({name: rows.where(rows["_extracted_at"] < SINCE) for name, rows in raw.items()}))
    folders = part_folders(lake, GOLD_LAYER, fact_delta.FACT_TABLE)

    changes = {r["order_item_id"]: r["change"] for r in fact_delta.refresh_fact_sales(lake, raw, SINCE).collect()}
    assert changes == {10: "changed", 20: "removed", 30: "changed", 50: "changed", 60: "changed", 61: "added", 80: "added"}
    stored = fact_delta.stored_fact_sales(lake)
    assert stored.schema == FACT_SALES and sorted(stored.collect()) == sorted(_rebuilt(raw).collect())
    after = part_folders(lake, GOLD_LAYER, fact_delta.FACT_TABLE)
    assert set(after) == {202504, 202505, 202506, 202507, 202508, 202509} and after[202507] == folders[202507]
    assert fact_delta.refresh_fact_sales(lake, raw, SINCE).count() == 0
    assert part_folders(lake, GOLD_LAYER, fact_delta.FACT_TABLE) == after
