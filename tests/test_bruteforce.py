"""Queries without reference SQL against straightforward Python versions
over the small and the odd tables."""

import csv
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from tests.conftest import DATA_DIR
from tidemark.plans import reports, silver
from tidemark.sources import product_feed

DATASETS = ["sf0.001", "odd"]


def table(dataset: str, name: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{DATA_DIR}/{dataset}/{name}.parquet')").fetchall()


def parse_csv_line(text: str):
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?))*', text):
        return None
    return next(csv.reader([text], quotechar='"', doublequote=True, strict=True))


def expected_customers(dataset: str):
    seen, out = set(), {}
    for file_name, line_no, line in table(dataset, "customer_csv"):
        if (file_name, line_no) in seen or line_no == 1:
            continue
        seen.add((file_name, line_no))
        text = line.removeprefix("﻿").removesuffix("\r")
        if text == "":
            continue
        fields = parse_csv_line(text)
        if fields is None or len(fields) != 8:
            continue
        values = [f if f != "" else None for f in fields]
        if values[0] is None or not re.fullmatch(r"[+-]?[0-9]+", values[0]) or abs(int(values[0])) >= 2**63:
            continue
        signup = None
        if values[7] is not None:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", values[7]):
                continue
            try:
                signup = dt.date.fromisoformat(values[7])
            except ValueError:
                continue
        out[(file_name, line_no)] = (int(values[0]), *values[1:7], signup)
    return out


def expected_products(dataset: str):
    usable = {}
    for response_id, fetched_at, _url, status, body in table(dataset, "product_feed"):
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or type(doc.get("id")) is not int:
            continue
        usable[response_id] = (fetched_at, doc)
    best = {}
    for rid, (fetched, doc) in usable.items():
        key = doc["id"]
        if key not in best or (fetched, rid) > (best[key][0], best[key][1]):
            best[key] = (fetched, rid, doc)
    out = {}
    for key, (fetched, rid, doc) in best.items():
        price = doc.get("price")
        try:
            price = Decimal(str(price).strip()).quantize(Decimal("0.01"), ROUND_HALF_UP) if price is not None else None
        except InvalidOperation:
            price = None
        out[key] = (doc.get("title"), doc.get("category"), doc.get("brand"), price, rid)
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_product_feed_matches_python_json(spark, dataset):
    parsed = product_feed.parse_product_feed(spark.read.parquet(f"{DATA_DIR}/{dataset}/product_feed.parquet"))
    got = {
        r.product_id: (r.title, r.category, r.brand, r.price, r.response_id)
        for r in product_feed.typed_products(parsed).collect()
    }
    assert got == expected_products(dataset)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_buyers_within_bounds(spark, dataset):
    from tidemark.plans import gold

    source_dir = f"{DATA_DIR}/{dataset}"
    fact = gold.fact_sales_from(spark, source_dir)
    exact = {}
    for r in fact.select("date_key", "customer_key").collect():
        k = (r.date_key // 10000, r.date_key // 100 % 100)
        keys, lines = exact.get(k, (set(), 0))
        keys.add(r.customer_key)
        exact[k] = (keys, lines + 1)
    exact = {k: (len(keys), lines) for k, (keys, lines) in exact.items()}
    got = {(r.year, r.month): (r.buyers_estimate, r.lines) for r in reports.approx_distinct_buyers(fact).collect()}
    assert set(got) == set(exact)
    for k, (est, lines) in got.items():
        true_n, true_lines = exact[k]
        assert lines == true_lines
        assert est == true_n if true_n < 100 else abs(est - true_n) <= 0.05 * true_n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_quantiles_within_rank_error(spark, dataset):
    source_dir = f"{DATA_DIR}/{dataset}"
    orders = silver.clean_table(spark, source_dir, "stg_orders")
    got = reports.approx_order_value_quantiles(orders).collect()
    totals = {}
    for r in orders.where("status = 'COMPLETED'").collect():
        totals.setdefault((r.order_date.year, r.order_date.month), []).append(float(r.total_amount))
    assert {(r.year, r.month) for r in got} == set(totals)
    for r in got:
        values = totals[(r.year, r.month)]
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
