"""Dashboard and analysis queries over the star schema.

Shape rules followed throughout:
- Aggregate the fact before it meets a dimension wherever the measure allows,
  so a hot key (the guest customer, the best-selling product) reaches the
  join as a handful of pre-aggregated rows, not a third of the fact.
- Count distinct orders with two grouping levels (key + order, then key)
  instead of `count(distinct)`, so both levels aggregate partially on the
  map side.
- Rankings over a growing set are never one global sort of that set: a top-k
  uses Spark's bounded per-partition top-k, and ranks are computed over the
  few distinct values that can make the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import safe_divide
from tidemark.plans import gold, silver
from tidemark.sources.tables import read_raw, read_table

MONEY_SUM = "decimal(31,2)"


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "year": (F.col("date_key") / 10000).cast("int"),
            "month": ((F.col("date_key") / 100) % 100).cast("int"),
        }
    )


def total_sales(fact: DataFrame) -> DataFrame:
    """Sales over all fact rows, and the part whose order payment is PAID."""
    return fact.agg(
        F.sum("line_amount").cast(MONEY_SUM).alias("total_sales"),
        F.sum(F.when(F.col("payment_status") == "PAID", F.col("line_amount"))).cast(MONEY_SUM).alias("paid_sales"),
    )


def total_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders in the fact."""
    return fact.select("order_id").distinct().agg(F.count("order_id").alias("total_orders"))


def total_customers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Distinct buyers in the fact next to the customer dimension's rows.

    The two one-row aggregates are stacked and folded instead of crossed, so
    the plan holds no cartesian product.
    """
    buyers = (
        fact.select("customer_key")
        .distinct()
        .agg(F.count("*").alias("buyers"))
        .withColumn("customers", F.lit(None).cast("long"))
    )
    customers = dim_customer.agg(F.count("*").alias("customers")).withColumn("buyers", F.lit(None).cast("long"))
    return (
        buyers.unionByName(customers)
        .agg(F.max("buyers").alias("buyers"), F.max("customers").alias("customers"))
        .select(F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce("customers", F.lit(0)).alias("customers"))
    )


def _per_key_orders(fact: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """Per `keys`: the given sums, rows, and distinct orders, in two levels."""
    first = fact.groupBy(*keys, "order_id").agg(
        *[F.sum(src).alias(name) for name, src in sums.items()], F.count("*").alias("lines")
    )
    return first.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sums], F.sum("lines").alias("lines"), F.count("*").alias("orders")
    )


SALES_TREND_GRAINS = ("day", "month", "quarter", "year")


def sales_trend(fact: DataFrame, dim_date: DataFrame, grain: str = "month") -> DataFrame:
    """Sales and distinct orders per calendar period; empty periods show 0.

    The fact is aggregated per period first; the calendar (as long as the
    date range) is then left-joined so every period appears.
    """
    if grain not in SALES_TREND_GRAINS:
        raise ValueError(f"grain must be one of {SALES_TREND_GRAINS}")
    period_cols = {
        "day": ["year", "month", "day"],
        "month": ["year", "month"],
        "quarter": ["year", "quarter"],
        "year": ["year"],
    }[grain]
    dated = fact.select("date_key", "order_id", "line_amount").withColumns(
        {
            "year": (F.col("date_key") / 10000).cast("int"),
            "month": ((F.col("date_key") / 100) % 100).cast("int"),
            "day": (F.col("date_key") % 100).cast("int"),
        }
    )
    dated = dated.withColumn("quarter", ((F.col("month") + 2) / 3).cast("int"))
    per_period = _per_key_orders(dated, period_cols, {"sales": "line_amount"})
    periods = dim_date.select(*period_cols).distinct()
    return (
        periods.join(per_period, period_cols, "left")
        .select(
            *period_cols,
            F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        )
    )


def _rank_desc(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """1 + the number of rows with a greater `value` (NULLs rank last).

    Ranks are computed over the distinct values only and joined back, so the
    single ordered window holds one row per distinct value.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("__n"))
    w = Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        value, (F.lit(1) + F.coalesce(F.sum("__n").over(w), F.lit(0))).cast("int").alias(rank_col)
    )
    ranked = ranked.withColumnRenamed(value, "__rank_value")
    return df.join(ranked, df[value].eqNullSafe(ranked["__rank_value"]), "inner").drop("__rank_value")


def product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, units, lines and distinct orders per category, ranked by
    revenue. Fact rows with no matching product are left out."""
    lines = fact.select("product_key", "order_id", "line_amount", "quantity").join(
        dim_product.select("product_key", "category"), "product_key", "inner"
    )
    per_cat = _per_key_orders(lines, ["category"], {"revenue": "line_amount", "units": "quantity"})
    per_cat = per_cat.select(
        "category",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.col("units").cast("long").alias("units"),
        F.col("lines").cast("long").alias("lines"),
        F.col("orders").cast("long").alias("orders"),
    )
    ranked = _rank_desc(per_cat, "revenue", "revenue_rank")
    return ranked.select("category", "revenue", "units", "lines", "orders", "revenue_rank")


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Products whose revenue rank is at most `n` (ties at the edge kept).

    Per-product totals are computed before the join. Spark keeps only the `n`
    best of each task before it brings the rows of the ranking together.
    """
    per_product = _per_key_orders(
        fact.select("product_key", "order_id", "line_amount", "quantity"),
        ["product_key"],
        {"revenue": "line_amount", "units": "quantity"},
    ).join(dim_product.select("product_key", "product_id", "product_name", "category"), "product_key", "inner")
    revenue = F.col("revenue").cast(MONEY_SUM)
    ranked = per_product.withColumn("revenue_rank", F.rank().over(Window.orderBy(revenue.desc_nulls_last())))
    return ranked.where(F.col("revenue_rank") <= n).select(
        "product_id",
        "product_name",
        "category",
        revenue.alias("revenue"),
        F.col("units").cast("long").alias("units"),
        F.col("orders").cast("long").alias("orders"),
        "revenue_rank",
    )


def customer_sales_summary(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per buyer in the fact: orders, lines, units, revenue, first and last
    order date. Aggregated per customer before the dimension lookup."""
    first = fact.groupBy("customer_key", "order_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("revenue"),
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
    )
    per_customer = first.groupBy("customer_key").agg(
        F.count("*").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
    )
    return per_customer.join(dim_customer.select("customer_key", "customer_id"), "customer_key", "left").select(
        "customer_key",
        "customer_id",
        F.col("orders").cast("long").alias("orders"),
        F.col("lines").cast("long").alias("lines"),
        F.col("units").cast("long").alias("units"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        gold.date_of_key("first_key").alias("first_order_date"),
        gold.date_of_key("last_key").alias("last_order_date"),
    )


def sales_by_country_month(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct buyers per country and month.

    Every order belongs to one customer, so distinct orders and buyers add up
    across customers: the fact is reduced to one row per (customer, month)
    before the customer lookup, and the hot guest customer reaches the join
    as one row per month.
    """
    dated = _year_month(fact.select("customer_key", "order_id", "date_key", "line_amount"))
    per_customer_month = _per_key_orders(dated, ["customer_key", "year", "month"], {"revenue": "line_amount"})
    with_country = per_customer_month.join(
        dim_customer.select("customer_key", "country"), "customer_key", "left"
    )
    return with_country.groupBy("country", "year", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").cast("long").alias("orders"),
        F.count("*").cast("long").alias("buyers"),
    )


# Payment statuses shown as columns of the monthly pivot, with their column names.
PIVOT_STATUSES = {"PAID": "paid_lines", "PENDING": "pending_lines", "REFUNDED": "refunded_lines"}


def payment_status_pivot(fact: DataFrame) -> DataFrame:
    """Fact lines per month by payment status as columns; NULL status is
    `unpaid_lines`; missing combinations are 0. One grouped aggregation."""
    from tidemark.operators.reshape import pivot_columns

    dated = _year_month(fact.select("date_key", "payment_status")).withColumn(
        "year_month", F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    )
    status_cols = pivot_columns("payment_status", list(PIVOT_STATUSES), aliases=list(PIVOT_STATUSES.values()))
    unpaid = F.count_if(F.col("payment_status").isNull()).alias("unpaid_lines")
    out = dated.groupBy("year_month").agg(*status_cols, unpaid)
    return out.select("year_month", *[F.col(c).cast("long").alias(c) for c in [*PIVOT_STATUSES.values(), "unpaid_lines"]])


def order_payment_balance(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per clean order: paid, pending and refunded amounts and what is still
    outstanding against the order total."""
    amount = F.coalesce(F.col("amount"), F.lit(0))
    per_order = stg_payments.groupBy("order_id").agg(
        *[
            F.sum(F.when(F.col("payment_status") == s, amount)).alias(f"{s.lower()}_amount")
            for s in ("PAID", "PENDING", "REFUNDED")
        ]
    )
    joined = stg_orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
    zero = F.lit(0).cast("decimal(22,2)")
    return joined.select(
        "order_id",
        "total_amount",
        *[
            F.coalesce(F.col(f"{s}_amount").cast("decimal(22,2)"), zero).alias(f"{s}_amount")
            for s in ("paid", "pending", "refunded")
        ],
    ).withColumn("outstanding", (F.col("total_amount") - F.col("paid_amount")).cast("decimal(23,2)"))


def refund_rate_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Share of each category's revenue whose order payment ended REFUNDED.

    Totals are taken per product first, then rolled up to the category.
    """
    per_product = fact.groupBy("product_key").agg(
        F.sum("line_amount").alias("revenue"),
        F.sum(F.when(F.col("payment_status") == "REFUNDED", F.col("line_amount"))).alias("refunded"),
    )
    per_cat = (
        per_product.join(dim_product.select("product_key", "category"), "product_key", "inner")
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"), F.sum("refunded").alias("refunded"))
    )
    revenue = F.col("revenue").cast(MONEY_SUM)
    refunded = F.coalesce(F.col("refunded"), F.lit(0)).cast(MONEY_SUM)
    return per_cat.select(
        "category",
        revenue.alias("revenue"),
        refunded.alias("refunded_revenue"),
        safe_divide(refunded.cast("double"), revenue.cast("double")).alias("refund_rate"),
    )


# Base-2 logarithm of the buyers a sketch holds exactly; beyond them its error is below 2 %.
SKETCH_LOG_SIZE = 14


def approx_distinct_buyers(fact: DataFrame) -> DataFrame:
    """Estimated distinct buyers per month, from one theta sketch per month, with exact line counts."""
    dated = _year_month(fact.select("date_key", "customer_key"))
    buyers = F.theta_sketch_estimate(F.theta_sketch_agg("customer_key", SKETCH_LOG_SIZE))
    return dated.groupBy("year", "month").agg(buyers.cast("long").alias("buyers_estimate"), F.count("*").cast("long").alias("lines"))


def sales_cube(stg: dict[str, DataFrame]) -> DataFrame:
    """Revenue and estimated buyers by customer country, product category and month, with every subtotal.

    One row per combination for each of the eight ways to split by some, all or none of the
    three; `by_country`, `by_category` and `by_month` say which way a row belongs to, and a
    column that it isn't split by is NULL. Every line with an order counts; an unknown country
    or category is NULL.

    Lines are summed up before they meet customers and products. Buyers are kept in one sketch
    for each finest combination, and subtotals merge those, so the lines are read once.
    """
    orders = stg["stg_orders"].select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
    lines = stg["stg_order_items"].select("order_id", "product_id", (F.col("quantity") * F.col("unit_price")).alias("amount"))
    sold = lines.join(orders, "order_id").groupBy("customer_id", "product_id", "month").agg(F.sum("amount").alias("revenue"))
    placed = sold.join(stg["stg_customers"].select("customer_id", "country"), "customer_id", "left").join(
        stg["stg_products"].select("product_id", "category"), "product_id", "left"
    )
    finest = placed.groupBy("country", "category", "month").agg(
        F.sum("revenue").alias("revenue"), F.theta_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("buyers")
    )
    split = [(F.grouping(c) == 0).alias(f"by_{c}") for c in ("country", "category", "month")]
    buyers = F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_LOG_SIZE)).cast("long")
    cube = finest.cube("country", "category", "month").agg(*split, F.sum("revenue").cast(MONEY_SUM).alias("revenue"), buyers.alias("buyers"))
    return cube.select("by_country", "by_category", "by_month", "country", "category", "month", "revenue", "buyers")


# Rank accuracy of the quantile sketch: 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_order_value_quantiles(stg_orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of COMPLETED order totals
    per order month (Greenwald-Khanna sketches, fixed memory per group)."""
    done = stg_orders.where(F.col("status") == "COMPLETED").select(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.col("total_amount").cast("double").alias("total"),
    )
    q = done.groupBy("year", "month").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("orders").cast("long"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# Jobs over the landed tables.


def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and buyers by country, category and month, with every subtotal."""
    return sales_cube(silver.silver_tables(read_raw(spark, source_dir)))


def total_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline: total sales and the part with a paid order payment."""
    return total_sales(gold.fact_sales_from(spark, source_dir))


def total_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline: distinct orders with at least one fact line."""
    return total_orders(gold.fact_sales_from(spark, source_dir))


def total_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline: distinct buyers next to the customer dimension's rows."""
    return total_customers(gold.fact_sales_from(spark, source_dir), gold.dim_customer_from(spark, source_dir))


def sales_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and orders over the full calendar, empty months as zero."""
    return sales_trend(gold.fact_sales_from(spark, source_dir), gold.dim_date_from(spark, source_dir), "month")


def sales_trend_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales and orders over the full calendar, empty days as zero."""
    return sales_trend(gold.fact_sales_from(spark, source_dir), gold.dim_date_from(spark, source_dir), "day")


def sales_trend_quarterly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly sales and orders over the full calendar, empty quarters as zero."""
    return sales_trend(gold.fact_sales_from(spark, source_dir), gold.dim_date_from(spark, source_dir), "quarter")


def sales_trend_yearly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales and orders over the full calendar."""
    return sales_trend(gold.fact_sales_from(spark, source_dir), gold.dim_date_from(spark, source_dir), "year")


def product_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, lines and orders per product category, ranked by revenue."""
    return product_performance(gold.fact_sales_from(spark, source_dir), gold.dim_product_from(spark, source_dir))


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by revenue (ties at the edge kept)."""
    return top_products(gold.fact_sales_from(spark, source_dir), gold.dim_product_from(spark, source_dir), 10)


def customer_sales_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer: orders, lines, units, revenue, first and last order date."""
    return customer_sales_summary(gold.fact_sales_from(spark, source_dir), gold.dim_customer_from(spark, source_dir))


def sales_by_country_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and buyers per customer country and month."""
    return sales_by_country_month(gold.fact_sales_from(spark, source_dir), gold.dim_customer_from(spark, source_dir))


def payment_status_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines per month by payment status as columns."""
    return payment_status_pivot(gold.fact_sales_from(spark, source_dir))


def order_payment_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean order: paid, pending and refunded amounts and what is outstanding."""
    return order_payment_balance(
        silver.clean_table(spark, source_dir, "stg_orders"), silver.clean_table(spark, source_dir, "stg_payments")
    )


def refund_rate_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each category's revenue whose order payment ended refunded."""
    return refund_rate_by_category(gold.fact_sales_from(spark, source_dir), gold.dim_product_from(spark, source_dir))


def approx_distinct_buyers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month (exact for small months)."""
    return approx_distinct_buyers(gold.fact_sales_from(spark, source_dir))


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per month."""
    return approx_order_value_quantiles(silver.clean_orders(read_table(spark, source_dir, "raw_orders")))


# Reference SQL (DuckDB dialect) of the reports over the raw tables.

TOTAL_SALES_SQL = gold.with_star_sql("""
SELECT CAST(sum(line_amount) AS DECIMAL(31,2)) AS total_sales,
       CAST(sum(CASE WHEN payment_status = 'PAID' THEN line_amount END) AS DECIMAL(31,2)) AS paid_sales
FROM fact_sales
""")

TOTAL_ORDERS_SQL = gold.with_star_sql("SELECT count(DISTINCT order_id) AS total_orders FROM fact_sales")

TOTAL_CUSTOMERS_SQL = gold.with_star_sql("""
SELECT (SELECT count(DISTINCT customer_key) FROM fact_sales) AS buyers,
       (SELECT count(*) FROM dim_customer) AS customers
""")

SALES_TREND_SQL = gold.with_star_sql("""
SELECT m.year, m.month, CAST(coalesce(s.sales, 0) AS DECIMAL(31,2)) AS sales, coalesce(s.orders, 0) AS orders
FROM (SELECT DISTINCT year, month FROM dim_date) m
LEFT JOIN (SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
                  sum(line_amount) AS sales, count(DISTINCT order_id) AS orders
           FROM fact_sales GROUP BY 1, 2) s
  ON m.year = s.year AND m.month = s.month
""")

SALES_TREND_DAILY_SQL = gold.with_star_sql("""
SELECT d.year, d.month, d.day, CAST(coalesce(s.sales, 0) AS DECIMAL(31,2)) AS sales, coalesce(s.orders, 0) AS orders
FROM dim_date d
LEFT JOIN (SELECT date_key, sum(line_amount) AS sales, count(DISTINCT order_id) AS orders FROM fact_sales GROUP BY 1) s
  ON d.date_key = s.date_key
""")

SALES_TREND_QUARTERLY_SQL = gold.with_star_sql("""
SELECT q.year, q.quarter, CAST(coalesce(s.sales, 0) AS DECIMAL(31,2)) AS sales, coalesce(s.orders, 0) AS orders
FROM (SELECT DISTINCT year, quarter FROM dim_date) q
LEFT JOIN (SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100 % 100 + 2) // 3 AS INTEGER) AS quarter,
                  sum(line_amount) AS sales, count(DISTINCT order_id) AS orders
           FROM fact_sales GROUP BY 1, 2) s
  ON q.year = s.year AND q.quarter = s.quarter
""")

SALES_TREND_YEARLY_SQL = gold.with_star_sql("""
SELECT y.year, CAST(coalesce(s.sales, 0) AS DECIMAL(31,2)) AS sales, coalesce(s.orders, 0) AS orders
FROM (SELECT DISTINCT year FROM dim_date) y
LEFT JOIN (SELECT CAST(date_key // 10000 AS INTEGER) AS year, sum(line_amount) AS sales, count(DISTINCT order_id) AS orders
           FROM fact_sales GROUP BY 1) s
  ON y.year = s.year
""")

PRODUCT_PERFORMANCE_SQL = gold.with_star_sql("""
SELECT category, revenue, units, lines, orders,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT p.category, CAST(sum(f.line_amount) AS DECIMAL(31,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
             count(*) AS lines, count(DISTINCT f.order_id) AS orders
      FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
      GROUP BY p.category)
""")

TOP_PRODUCTS_SQL = gold.with_star_sql("""
SELECT * FROM (
  SELECT product_id, product_name, category, revenue, units, orders,
         CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM (SELECT p.product_id, p.product_name, p.category, CAST(sum(f.line_amount) AS DECIMAL(31,2)) AS revenue,
               CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.order_id) AS orders
        FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
        GROUP BY p.product_id, p.product_name, p.category))
WHERE revenue_rank <= 10
""")

CUSTOMER_SALES_SUMMARY_SQL = gold.with_star_sql("""
SELECT f.customer_key, c.customer_id, f.orders, f.lines, f.units, f.revenue,
       CAST(strptime(CAST(f.first_key AS VARCHAR), '%Y%m%d') AS DATE) AS first_order_date,
       CAST(strptime(CAST(f.last_key AS VARCHAR), '%Y%m%d') AS DATE) AS last_order_date
FROM (SELECT customer_key, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(line_amount) AS DECIMAL(31,2)) AS revenue, min(date_key) AS first_key, max(date_key) AS last_key
      FROM fact_sales GROUP BY customer_key) f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
""")

SALES_BY_COUNTRY_MONTH_SQL = gold.with_star_sql("""
SELECT c.country, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
       CAST(sum(f.line_amount) AS DECIMAL(31,2)) AS revenue, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_key) AS buyers
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
""")

PAYMENT_STATUS_PIVOT_SQL = gold.with_star_sql("""
SELECT printf('%04d-%02d', date_key // 10000, date_key // 100 % 100) AS year_month,
       count(*) FILTER (WHERE payment_status = 'PAID') AS paid_lines,
       count(*) FILTER (WHERE payment_status = 'PENDING') AS pending_lines,
       count(*) FILTER (WHERE payment_status = 'REFUNDED') AS refunded_lines,
       count(*) FILTER (WHERE payment_status IS NULL) AS unpaid_lines
FROM fact_sales GROUP BY 1
""")

ORDER_PAYMENT_BALANCE_SQL = silver.with_silver_sql("""
SELECT o.order_id, o.total_amount,
       CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(coalesce(p.pending, 0) AS DECIMAL(22,2)) AS pending_amount,
       CAST(coalesce(p.refunded, 0) AS DECIMAL(22,2)) AS refunded_amount,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(23,2)) AS outstanding
FROM stg_orders o LEFT JOIN (
  SELECT order_id,
         sum(CASE WHEN payment_status = 'PAID' THEN coalesce(amount, 0) END) AS paid,
         sum(CASE WHEN payment_status = 'PENDING' THEN coalesce(amount, 0) END) AS pending,
         sum(CASE WHEN payment_status = 'REFUNDED' THEN coalesce(amount, 0) END) AS refunded
  FROM stg_payments GROUP BY order_id) p ON o.order_id = p.order_id
""")

REFUND_RATE_BY_CATEGORY_SQL = gold.with_star_sql("""
SELECT category, revenue, refunded_revenue,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(refunded_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS refund_rate
FROM (SELECT p.category, CAST(sum(f.line_amount) AS DECIMAL(31,2)) AS revenue,
             CAST(coalesce(sum(CASE WHEN f.payment_status = 'REFUNDED' THEN f.line_amount END), 0) AS DECIMAL(31,2)) AS refunded_revenue
      FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category)
""")

# Counts buyers exactly, as the estimate does up to the size of its sketch.
SALES_CUBE_SQL = silver.with_silver_sql("""
SELECT grouping(c.country) = 0 AS by_country, grouping(p.category) = 0 AS by_category, grouping(m.month) = 0 AS by_month,
       c.country, p.category, m.month, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(31,2)) AS revenue, count(DISTINCT o.customer_id) AS buyers
FROM stg_order_items l JOIN stg_orders o USING (order_id)
JOIN (SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM stg_orders) m USING (order_id)
LEFT JOIN stg_customers c ON c.customer_id = o.customer_id LEFT JOIN stg_products p ON p.product_id = l.product_id
GROUP BY CUBE (c.country, p.category, m.month)
""")
