"""A hot key holding a third of the lines: results stay exact and the plans
reduce the hot key on the map side."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tidemark.plans import reports
from tidemark.schemas import FACT_SALES


@pytest.fixture(scope="module")
def skewed_fact(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        customer = 1 if hot else rng.randint(2, 400)
        product = 3 if hot else rng.randint(4, 60)
        order = i // 2
        day = dt.date(2025, 1, 1) + dt.timedelta(days=order % 90)
        qty = rng.randint(1, 5)
        price = Decimal(rng.randint(100, 9999)) / 100
        rows.append(
            (
                f"s{i}",
                order,
                i,
                f"c{customer}",
                f"p{product}",
                int(day.strftime("%Y%m%d")),
                qty,
                price,
                (qty * price).quantize(Decimal("0.01")),
                "CARD",
                "PAID" if i % 5 else None,
            )
        )
    return spark.createDataFrame(rows, FACT_SALES).repartition(6), rows


def test_customer_summary_exact_under_skew(spark, skewed_fact):
    fact, rows = skewed_fact
    dims = spark.createDataFrame(
        [(f"c{c}", c, f"n{c}", None, None, "NO", None) for c in range(1, 401)],
        "customer_key string, customer_id bigint, full_name string, email string, city string, country string, signup_date date",
    )
    got = {r.customer_key: (r.orders, r.lines, r.units, r.revenue) for r in reports.customer_sales_summary(fact, dims).collect()}
    want = {}
    for _s, order, _i, cust, _p, _d, qty, _u, amount, _m, _st in rows:
        orders, lines, units, revenue = want.get(cust, (set(), 0, 0, Decimal(0)))
        orders.add(order)
        want[cust] = (orders, lines + 1, units + qty, revenue + amount)
    assert got == {k: (len(o), n, u, r) for k, (o, n, u, r) in want.items()}
    assert got["c1"][1] == 1000


def test_hot_key_is_reduced_before_the_shuffle(spark, skewed_fact):
    fact, _ = skewed_fact
    dims = spark.createDataFrame([("c1", 1, "NO")], "customer_key string, customer_id bigint, country string")
    plan = reports.sales_by_country_month(fact, dims)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan


def test_product_performance_exact_under_skew(spark, skewed_fact):
    fact, rows = skewed_fact
    products = spark.createDataFrame(
        [(f"p{p}", p, f"prod{p}", "Hot" if p == 3 else f"Cat{p % 4}", None, None) for p in range(3, 61)],
        "product_key string, product_id bigint, product_name string, category string, brand string, price decimal(10,2)",
    )
    got = {r.category: (r.revenue, r.units, r.lines, r.orders) for r in reports.product_performance(fact, products).collect()}
    want = {}
    for _s, order, _i, _c, prod, _d, qty, _u, amount, _m, _st in rows:
        cat = "Hot" if prod == "p3" else f"Cat{int(prod[1:]) % 4}"
        revenue, units, lines, orders = want.get(cat, (Decimal(0), 0, 0, set()))
        orders.add(order)
        want[cat] = (revenue + amount, units + qty, lines + 1, orders)
    assert got == {k: (r, u, n, len(o)) for k, (r, u, n, o) in want.items()}
