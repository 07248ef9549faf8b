"""The whole run, the layer suites and plan shapes."""

import tempfile

import pytest

from tests.builders import clean_world
from tidemark.plans import gold, quality, reports, silver


def test_silver_is_idempotent(spark):
    world = clean_world(spark)
    once = silver.clean_customers(world["raw_customers"])
    twice = silver.clean_customers(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_trend_sums_to_total_sales(spark, sf001):
    trend = reports.sales_trend_job(spark, sf001).agg({"sales": "sum"}).first()[0]
    total = reports.total_sales_job(spark, sf001).first().total_sales
    assert trend == total


def test_fact_has_one_row_per_line_with_an_order(spark, sf001):
    fact = gold.fact_sales_from(spark, sf001)
    lines = silver.clean_table(spark, sf001, "stg_order_items")
    orders = silver.clean_table(spark, sf001, "stg_orders")
    assert fact.count() == lines.join(orders, "order_id", "left_semi").count()
    assert fact.select("order_item_id").distinct().count() == fact.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    "fact_sales_from",
    "total_sales_job",
    "product_performance_job",
    "customer_sales_summary_job",
    "sales_by_country_month_job",
    "approx_distinct_buyers_job",
    "top_products_job",
    "payment_status_pivot_job",
    "sales_trend_job",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_and_never_cross_join(spark, sf001, name):
    job = getattr(gold, name, None) or getattr(reports, name)
    plan = _plan(job(spark, sf001))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_suites_name_every_check(spark, sf001):
    star = gold.star_from(spark, sf001)
    assert len(quality.silver_suite(star)) == 23
    assert len(quality.gold_suite(star)) == 21
