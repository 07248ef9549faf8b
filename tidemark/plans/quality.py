"""The pipeline's data tests, audits and raw-layer profiles.

Single tests return their offending rows. The layer suites return one
summary row per test and write every offending row to the lake's `audit`
layer in the same run, so a failure can be inspected after the fact.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import content_digest
from tidemark.operators import checks as C
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.suite import Check, failing_rows, summarize_written
from tidemark.plans import gold, silver
from tidemark.plans.bronze_audit import load_audit
from tidemark.schemas import LOAD_COLUMNS, RAW_TABLES
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_raw, read_table

AUDIT_LAYER = "audit"

# Codes the clean layer accepts for order status, payment method and payment status.
ORDER_STATUSES = ("COMPLETED", "PENDING", "CANCELLED", "RETURNED")
PAYMENT_METHODS = ("CARD", "PAYPAL", "BANK_TRANSFER", "CASH")
PAYMENT_STATUSES = ("PAID", "PENDING", "REFUNDED")

# Payment methods the business refuses.
DENIED_PAYMENT_METHODS = ("CRYPTO", "GIFT_CARD")


def _stg(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return silver.clean_table(spark, source_dir, name)


# Layer suites


def _unique_not_null(model: str, df: DataFrame, column: str) -> list[Check]:
    return [
        Check(f"unique_{model}_{column}", C.check_unique(df, column)),
        Check(f"not_null_{model}_{column}", C.check_not_null(df, column)),
    ]


def silver_suite(stg: dict[str, DataFrame]) -> list[Check]:
    """The 23 tests of the clean layer."""
    cu, pr, od, li, pa = (
        stg["stg_customers"],
        stg["stg_products"],
        stg["stg_orders"],
        stg["stg_order_items"],
        stg["stg_payments"],
    )
    checks: list[Check] = []
    checks += _unique_not_null("stg_customers", cu, "customer_id")
    checks.append(Check("not_null_stg_customers_email", C.check_not_null(cu, "email")))
    checks += _unique_not_null("stg_products", pr, "product_id")
    checks.append(Check("not_null_stg_products_price", C.check_not_null(pr, "price")))
    checks += _unique_not_null("stg_orders", od, "order_id")
    checks.append(Check("not_null_stg_orders_customer_id", C.check_not_null(od, "customer_id")))
    checks.append(
        Check("relationships_stg_orders_customer_id", C.check_relationships(od, "customer_id", cu, "customer_id"))
    )
    checks.append(Check("accepted_values_stg_orders_status", C.check_accepted_values(od, "status", ORDER_STATUSES)))
    checks += _unique_not_null("stg_order_items", li, "order_item_id")
    checks.append(Check("not_null_stg_order_items_order_id", C.check_not_null(li, "order_id")))
    checks.append(Check("not_null_stg_order_items_product_id", C.check_not_null(li, "product_id")))
    checks.append(
        Check("relationships_stg_order_items_order_id", C.check_relationships(li, "order_id", od, "order_id"))
    )
    checks.append(
        Check("relationships_stg_order_items_product_id", C.check_relationships(li, "product_id", pr, "product_id"))
    )
    checks += _unique_not_null("stg_payments", pa, "payment_id")
    checks.append(Check("not_null_stg_payments_order_id", C.check_not_null(pa, "order_id")))
    checks.append(Check("relationships_stg_payments_order_id", C.check_relationships(pa, "order_id", od, "order_id")))
    checks.append(
        Check(
            "accepted_values_stg_payments_payment_method",
            C.check_accepted_values(pa, "payment_method", PAYMENT_METHODS),
        )
    )
    checks.append(
        Check(
            "accepted_values_stg_payments_payment_status",
            C.check_accepted_values(pa, "payment_status", PAYMENT_STATUSES),
        )
    )
    return checks


def gold_suite(g: dict[str, DataFrame]) -> list[Check]:
    """The 21 tests of the star schema."""
    dc, dp, dd, fs = g["dim_customer"], g["dim_product"], g["dim_date"], g["fact_sales"]
    checks: list[Check] = []
    checks += _unique_not_null("dim_customer", dc, "customer_key")
    checks += _unique_not_null("dim_customer", dc, "customer_id")
    checks += _unique_not_null("dim_product", dp, "product_key")
    checks += _unique_not_null("dim_product", dp, "product_id")
    checks += _unique_not_null("dim_date", dd, "date_key")
    checks.append(Check("not_null_dim_date_date", C.check_not_null(dd, "date")))
    checks += _unique_not_null("fact_sales", fs, "sales_key")
    for col in ("customer_key", "product_key", "date_key", "quantity", "line_amount"):
        checks.append(Check(f"not_null_fact_sales_{col}", C.check_not_null(fs, col)))
    checks.append(
        Check(
            "relationships_fact_sales_customer_key",
            C.check_relationships(fs, "customer_key", dc, "customer_key"),
        )
    )
    checks.append(
        Check("relationships_fact_sales_product_key", C.check_relationships(fs, "product_key", dp, "product_key"))
    )
    checks.append(Check("relationships_fact_sales_date_key", C.check_relationships(fs, "date_key", dd, "date_key")))
    return checks


def run_suite(spark: SparkSession, suite_name: str, checks: list[Check], lake: Lake | None = None) -> DataFrame:
    """Write every offending row of the suite to the audit layer (one job for
    all checks), then return the summary (one row per check) counted from
    what was written."""
    lake = lake or Lake.of(spark)
    written = lake.publish(failing_rows(checks), AUDIT_LAYER, f"{suite_name}_failures")
    return summarize_written(spark, checks, written)


def publish_all(lake: Lake, layer: str, tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
    """Write each table and return the written tables. Checks then scan
    these files instead of re-deriving a table once per check.

    The writes are independent Spark jobs, so up to `parallel` of them are
    submitted at once from driver threads and Spark schedules their tasks
    side by side; any failed write fails the call.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(lake.publish, df, layer, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def silver_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the Silver tables, then run the Silver suite on them."""
    lake = Lake.of(spark)
    stg = publish_all(lake, silver.SILVER_LAYER, silver.silver_tables(read_raw(spark, source_dir)))
    return run_suite(spark, "silver_checks", silver_suite(stg), lake)


def gold_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the Silver and Gold tables, then run the Gold suite."""
    lake = Lake.of(spark)
    stg = publish_all(lake, silver.SILVER_LAYER, silver.silver_tables(read_raw(spark, source_dir)))
    star = publish_all(lake, gold.GOLD_LAYER, gold.gold_tables(stg))
    return run_suite(spark, "gold_checks", gold_suite(star), lake)


# Single tests on the project's tables


def check_expression_is_true_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines with a non-positive quantity or a negative price."""
    return C.check_expression_is_true(_stg(spark, source_dir, "stg_order_items"), "quantity > 0 AND unit_price >= 0")


def check_unique_combination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders carrying the same product on two fact rows."""
    return C.check_unique_combination(gold.fact_sales_from(spark, source_dir), ["order_id", "product_key"])


def check_at_least_one_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods none of whose payments has a payment date."""
    return C.check_at_least_one(_stg(spark, source_dir, "stg_payments"), "payment_date", ["payment_method"])


def check_not_constant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories whose products all have one price."""
    return C.check_not_constant(gold.dim_product_from(spark, source_dir), "price", ["category"])


def check_not_empty_string_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed orders whose status is empty after trimming spaces."""
    rows = C.check_not_empty_string(read_table(spark, source_dir, "raw_orders"), "status")
    return rows.select("_raw_id", "order_id", "status")


def check_not_null_proportion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries where fewer than three quarters of customers have a phone."""
    return C.check_not_null_proportion(_stg(spark, source_dir, "stg_customers"), "phone", 0.75, 1.0, ["country"]).select(
        "country", "share", F.col("rows").cast("long")
    )


def check_relationships_where_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid payments whose order is not completed or returned."""
    rows = C.check_relationships_where(
        _stg(spark, source_dir, "stg_payments"),
        "order_id",
        _stg(spark, source_dir, "stg_orders"),
        "order_id",
        from_condition=F.col("payment_status") == "PAID",
        to_condition=F.col("status").isin("COMPLETED", "RETURNED"),
    )
    return rows.select("payment_id", "order_id")


def check_not_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean payments using a denied method."""
    return C.check_not_accepted_values(_stg(spark, source_dir, "stg_payments"), "payment_method", DENIED_PAYMENT_METHODS)


def check_sequential_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids that do not follow the previous line id of their order by 1."""
    rows = C.check_sequential_values(
        _stg(spark, source_dir, "stg_order_items"), "order_item_id", 1, group_by=["order_id"]
    )
    return rows.select("order_id", "order_item_id", "previous_order_item_id")


def check_mutually_exclusive_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Syncs whose time window overlaps the next sync's window in a table."""
    audit = load_audit(read_raw(spark, source_dir))
    rows = C.check_mutually_exclusive_ranges(
        audit,
        "first_extracted_at",
        "last_extracted_at",
        partition_by=["table_name"],
        gaps="allowed",
        zero_length_range_allowed=True,
        keep=["sync_id"],
    )
    return rows.select("table_name", "sync_id", "lower_bound", "upper_bound", "next_lower_bound")


def check_accepted_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines with a quantity outside 1..100."""
    return C.check_accepted_range(_stg(spark, source_dir, "stg_order_items"), "quantity", 1, 100).select(
        "order_item_id", "quantity"
    )


# The moment the order recency test is judged against.
RECENCY_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def check_recency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Is the newest clean order change within two days of the given moment?"""
    return C.check_recency(_stg(spark, source_dir, "stg_orders"), "updated_at", "day", 2, RECENCY_AS_OF)


def check_columns_equal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose amount differs from their order's total."""
    pays = _stg(spark, source_dir, "stg_payments").select("payment_id", "order_id", "amount")
    orders = _stg(spark, source_dir, "stg_orders").select("order_id", "total_amount")
    return C.check_columns_equal(pays.join(orders, "order_id", "inner"), "amount", "total_amount").select(
        "payment_id", "order_id", "amount", "total_amount"
    )


def check_equal_rowcount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose fact rows and clean lines differ in number."""
    return C.check_equal_rowcount(
        gold.fact_sales_from(spark, source_dir), _stg(spark, source_dir, "stg_order_items"), ["order_id"]
    )


def check_fewer_rows_than_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does the fact have strictly fewer rows than the raw line log?"""
    return C.check_fewer_rows_than(gold.fact_sales_from(spark, source_dir), read_table(spark, source_dir, "raw_order_items"))


def check_equality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored order totals against totals rolled up from lines, as sets."""
    from tidemark.plans.maintenance import rollup_order_totals

    orders = _stg(spark, source_dir, "stg_orders")
    rolled = rollup_order_totals(orders, _stg(spark, source_dir, "stg_order_items"))
    return C.check_equality(orders, rolled, compare_columns=["order_id", "total_amount"])


def check_cardinality_equality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids appearing a different number of times among payments and orders."""
    return C.check_cardinality_equality(
        _stg(spark, source_dir, "stg_orders"), "order_id", _stg(spark, source_dir, "stg_payments"), "order_id"
    )


# Audit of the source's declared constraints


def current_source_state(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per raw table, the newest row of each non-NULL key, values uncleaned."""
    out = {}
    for name, table in RAW_TABLES.items():
        cursor = None if table.cursor == table.key else table.cursor
        out[name] = latest_per_key(raw[name], table.key, cursor, "_extracted_at", "_generation_id", "_raw_id")
    return out


def _count_by_parent(child: DataFrame, key: str, parents: DataFrame, name: str, counts: dict[str, F.Column]) -> DataFrame:
    """One row: child rows without `key` and those whose parent is missing
    (`parents`: its key, then a column that is never NULL), and `counts` over all of them."""
    per_id = child.groupBy(key).agg(F.count("*").alias("__n"), *[c.alias(n) for n, c in counts.items()])
    parent, found = (F.col(c) for c in parents.columns)
    violations = {
        f"{name}_not_null": F.when(F.col(key).isNull(), F.col("__n")),
        f"{name}_fk": F.when(F.col(key).isNotNull() & found.isNull(), F.col("__n")),
        **{n: F.col(n) for n in counts},
    }
    joined = per_id.join(parents, F.col(key) == parent, "left")
    return joined.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in violations.items()])


def source_constraint_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source database's constraints, one row each.

    NULL keys are counted on the raw rows (one aggregate over the four
    keyed tables' rows); everything else on the current state, with all
    constraints of a table fused into one aggregate: foreign keys are left
    joins to the parents' key sets, counted where the reference is present
    and the parent is missing.
    """
    from tidemark.operators.reshape import columns_to_rows, fold_one_row

    cur = current_source_state(raw)
    cu, pr, od, li, pa = (
        cur["raw_customers"],
        cur["raw_products"],
        cur["raw_orders"],
        cur["raw_order_items"],
        cur["raw_payments"],
    )

    def parent_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.select(F.col(key).alias(alias), F.lit(True).alias(f"{alias}_found"))

    def missing(child_col: str, alias: str) -> F.Column:
        return F.count_if(F.col(child_col).isNotNull() & F.col(f"{alias}_found").isNull())

    raw_nulls = [
        raw[table].agg(F.count_if(F.col(RAW_TABLES[table].key).isNull()).alias(f"{short}_id_not_null"))
        for short, table in (
            ("customers", "raw_customers"),
            ("products", "raw_products"),
            ("orders", "raw_orders"),
            ("payments", "raw_payments"),
        )
    ]
    shared_emails = cu.where(F.col("email").isNotNull()).groupBy("email").agg(F.count("*").alias("n")).where("n > 1")
    customers = cu.agg(F.count_if(F.col("email").isNull()).alias("customers_email_not_null"))
    emails = shared_emails.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("customers_email_unique"))
    products = pr.agg(F.count_if(F.col("price") < 0).alias("products_price_nonnegative"))
    # A customer or product may hold a third of the rows, so rows are counted per id before they meet the parents.
    orders = _count_by_parent(od, "customer_id", parent_keys(cu, "customer_id", "cust"), "orders_customer", {})
    lines = _count_by_parent(
        li.join(parent_keys(od, "order_id", "ord"), li["order_id"] == F.col("ord"), "left"),
        "product_id",
        parent_keys(pr, "product_id", "prod"),
        "order_items_product",
        {
            "order_items_order_not_null": F.count_if(F.col("order_id").isNull()),
            "order_items_quantity_positive": F.count_if(F.col("quantity") <= 0),
            "order_items_order_fk": missing("order_id", "ord"),
        },
    )
    payments = pa.join(parent_keys(od, "order_id", "ord"), pa["order_id"] == F.col("ord"), "left").agg(
        missing("order_id", "ord").alias("payments_order_fk")
    )
    wide = fold_one_row([*raw_nulls, customers, emails, products, orders, lines, payments])
    return columns_to_rows(wide, SOURCE_CONSTRAINTS, "constraint_name", "violations").select(
        "constraint_name", F.col("violations").cast("long")
    )


# The audited source constraints, in report order.
SOURCE_CONSTRAINTS = (
    "customers_id_not_null",
    "products_id_not_null",
    "orders_id_not_null",
    "payments_id_not_null",
    "customers_email_not_null",
    "orders_customer_not_null",
    "order_items_order_not_null",
    "order_items_product_not_null",
    "customers_email_unique",
    "products_price_nonnegative",
    "order_items_quantity_positive",
    "orders_customer_fk",
    "order_items_order_fk",
    "order_items_product_fk",
    "payments_order_fk",
)


def source_constraint_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the source database's constraints in the current source state."""
    return source_constraint_audit(read_raw(spark, source_dir))


# Raw-layer profiles


def duplicate_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct keys, repeated keys, keys whose versions
    differ in a source column, exact copies and NULL keys.

    Each table is read once. Its rows are shuffled as their key and two digests, of the
    source columns and of the load columns, and counted in three steps that each shrink on
    the map side, so neither wide rows nor a key with a third of them travel far.
    """
    parts = []
    for name, table in RAW_TABLES.items():
        key = F.col(table.key).alias("key")
        digests = raw[name].select(key, content_digest(*table.source_columns).alias("version"), content_digest(*LOAD_COLUMNS).alias("load"))
        distinct_rows = digests.groupBy("key", "version", "load").agg(F.count("*").alias("n"))
        versions = distinct_rows.groupBy("key", "version").agg(F.sum("n").alias("n"), F.count("*").alias("d"))
        keys = versions.groupBy("key").agg(F.sum("n").alias("n"), F.sum("d").alias("d"), F.count("*").alias("v"))
        count = lambda condition: F.count_if(F.col("key").isNotNull() & condition)
        total = lambda n: F.coalesce(F.sum(n), F.lit(0))
        parts.append(
            keys.agg(
                F.lit(name).alias("table_name"),
                total("n").alias("rows"),
                F.count("key").alias("distinct_keys"),
                count(F.col("n") > 1).alias("repeated_keys"),
                count(F.col("v") > 1).alias("conflicting_keys"),
                (total("n") - total("d")).alias("exact_copies"),
                total(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and source column: rows, NULLs, blanks (text that is
    empty or only spaces; 0 for other types) and the NULL share. One
    aggregate per table, stacked into rows."""
    parts = []
    for name, table in RAW_TABLES.items():
        df = raw[name]
        aggs = [F.count("*").alias("__rows")]
        for f in table.source.fields:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
            if f.dataType.typeName() == "string":
                aggs.append(F.count_if(F.trim(F.col(f.name)) == "").alias(f"b__{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"b__{f.name}"))
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.col("__rows").alias("rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.col(f"n__{f.name}").cast("long").alias("nulls"),
                            F.col(f"b__{f.name}").cast("long").alias("blanks"),
                        )
                        for f in table.source.fields
                    ]
                )
            ).alias("c"),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("c.column_name").alias("column_name"),
                F.col("rows").cast("long"),
                F.col("c.nulls").alias("nulls"),
                F.col("c.blanks").alias("blanks"),
                F.try_divide(F.col("c.nulls").cast("double"), F.col("rows").cast("double")).alias("null_share"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate profile of each raw table."""
    return duplicate_report(read_raw(spark, source_dir))


def null_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts of every source column of the raw tables."""
    return null_report(read_raw(spark, source_dir))


# Expected share bounds of each clean order status; any other value must not occur.
STATUS_SHARE_BOUNDS = {
    "COMPLETED": (0.5, 0.95),
    "PENDING": (0.0, 0.4),
    "CANCELLED": (0.0, 0.2),
    "RETURNED": (0.0, 0.15),
}
OTHER_SHARE_BOUNDS = (0.0, 0.0)


def value_distribution(df: DataFrame, column: str, bounds: dict, other=(0.0, 0.0), count_name: str = "rows") -> DataFrame:
    """Per distinct value (NULL as its own value): rows, share of all rows,
    the value's bounds and whether the share lies within them."""
    counts = df.groupBy(F.col(column).alias(column)).agg(F.count("*").alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    lower = F.lit(other[0])
    upper = F.lit(other[1])
    for value, (lo, hi) in bounds.items():
        lower = F.when(F.col(column) == value, F.lit(lo)).otherwise(lower)
        upper = F.when(F.col(column) == value, F.lit(hi)).otherwise(upper)
    share = (F.col(count_name) / total).cast("double")
    return counts.select(
        column,
        F.col(count_name).cast("long"),
        share.alias("share"),
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        ((share >= lower) & (share <= upper)).alias("passed"),
    )


def value_distribution_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of clean order statuses against their expected bounds."""
    orders = _stg(spark, source_dir, "stg_orders")
    return value_distribution(orders, "status", STATUS_SHARE_BOUNDS, OTHER_SHARE_BOUNDS, count_name="orders")


def row_counts(tables: dict[tuple[str, str], DataFrame], lower: int = 1, upper: int | None = None) -> DataFrame:
    """Row count of each (layer, table) and whether it lies within the
    inclusive bounds."""
    parts = []
    for (layer, name), df in tables.items():
        parts.append(df.agg(F.count("*").alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = F.col("rows") >= lower
    if upper is not None:
        ok = ok & (F.col("rows") <= upper)
    return out.select("layer", "table_name", F.col("rows").cast("long"), ok.alias("passed"))


def row_count_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every raw, Silver and Gold table against a lower bound of 1."""
    raw = read_raw(spark, source_dir)
    stg = silver.silver_tables(raw)
    g = gold.gold_tables(stg)
    tables = {("raw", n): df for n, df in raw.items()}
    tables.update({("silver", n): df for n, df in stg.items()})
    tables.update({("gold", n): df for n, df in g.items()})
    return row_counts(tables, lower=1)


# Reference SQL (DuckDB dialect) of the tests and profiles over the raw tables.


CHECK_EXPRESSION_IS_TRUE_SQL = silver.with_silver_sql(
    "SELECT * FROM stg_order_items WHERE NOT coalesce(quantity > 0 AND unit_price >= 0, true)"
)

CHECK_UNIQUE_COMBINATION_SQL = gold.with_star_sql(
    "SELECT order_id, product_key, count(*) AS n_records FROM fact_sales GROUP BY 1, 2 HAVING count(*) > 1"
)

CHECK_AT_LEAST_ONE_SQL = silver.with_silver_sql(
    "SELECT payment_method, count(*) AS rows FROM stg_payments GROUP BY 1 HAVING count(payment_date) = 0"
)

CHECK_NOT_CONSTANT_SQL = gold.with_star_sql(
    "SELECT category, max(price) AS price, count(*) AS rows FROM dim_product GROUP BY 1 HAVING count(DISTINCT price) = 1"
)

CHECK_NOT_EMPTY_STRING_SQL = "SELECT _raw_id, order_id, status FROM raw_orders WHERE trim(status) = ''"

CHECK_NOT_NULL_PROPORTION_SQL = silver.with_silver_sql("""
SELECT country, share, rows FROM (
  SELECT country, CAST(count(phone) AS DOUBLE) / count(*) AS share, count(*) AS rows FROM stg_customers GROUP BY 1)
WHERE share < 0.75 OR share > 1
""")

CHECK_RELATIONSHIPS_WHERE_SQL = silver.with_silver_sql("""
SELECT payment_id, order_id FROM stg_payments
WHERE payment_status = 'PAID' AND order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM stg_orders WHERE status IN ('COMPLETED', 'RETURNED') AND order_id IS NOT NULL)
""")

CHECK_NOT_ACCEPTED_VALUES_SQL = silver.with_silver_sql("""
SELECT payment_method AS value, count(*) AS n_records FROM stg_payments
WHERE payment_method IN ('CRYPTO', 'GIFT_CARD') GROUP BY 1
""")

CHECK_SEQUENTIAL_VALUES_SQL = silver.with_silver_sql("""
SELECT order_id, order_item_id, previous_order_item_id FROM (
  SELECT order_id, order_item_id,
         lag(order_item_id) OVER (PARTITION BY order_id ORDER BY order_item_id) AS previous_order_item_id
  FROM stg_order_items)
WHERE previous_order_item_id IS NOT NULL AND order_item_id IS DISTINCT FROM previous_order_item_id + 1
""")

CHECK_ACCEPTED_RANGE_SQL = silver.with_silver_sql(
    "SELECT order_item_id, quantity FROM stg_order_items WHERE quantity < 1 OR quantity > 100"
)

CHECK_RECENCY_SQL = silver.with_silver_sql("""
SELECT max(updated_at) AS most_recent, TIMESTAMPTZ '2026-06-29 00:00:00+00' AS threshold,
       (max(updated_at) IS NULL OR max(updated_at) < TIMESTAMPTZ '2026-06-29 00:00:00+00') AS failed
FROM stg_orders
""")

CHECK_COLUMNS_EQUAL_SQL = silver.with_silver_sql("""
SELECT p.payment_id, p.order_id, p.amount, o.total_amount
FROM stg_payments p JOIN stg_orders o ON p.order_id = o.order_id
WHERE p.amount <> o.total_amount
""")

CHECK_EQUAL_ROWCOUNT_SQL = gold.with_star_sql("""
SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.n, 0) AS model_rows, coalesce(b.n, 0) AS compare_rows,
       abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS difference
FROM (SELECT order_id, count(*) AS n FROM fact_sales GROUP BY 1) a
FULL JOIN (SELECT order_id, count(*) AS n FROM stg_order_items GROUP BY 1) b ON a.order_id IS NOT DISTINCT FROM b.order_id
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
""")

CHECK_FEWER_ROWS_THAN_SQL = gold.with_star_sql("""
SELECT m AS model_rows, c AS compare_rows, CASE WHEN m < c THEN 0 WHEN m = c THEN 1 ELSE m - c END AS failures
FROM (SELECT (SELECT count(*) FROM fact_sales) AS m, (SELECT count(*) FROM raw_order_items) AS c)
""")

_ROLLED_SQL = """
rolled AS (
  SELECT o.order_id, CAST(coalesce(t.total, o.total_amount) AS DECIMAL(12,2)) AS total_amount
  FROM stg_orders o LEFT JOIN (SELECT order_id, sum(quantity * unit_price) AS total FROM stg_order_items GROUP BY 1) t
  ON o.order_id = t.order_id)
"""

CHECK_EQUALITY_SQL = silver.with_silver_sql(
    """
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT order_id, total_amount FROM stg_orders EXCEPT SELECT order_id, total_amount FROM rolled)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT order_id, total_amount FROM rolled EXCEPT SELECT order_id, total_amount FROM stg_orders)
""",
    extra_ctes=_ROLLED_SQL,
)

CHECK_CARDINALITY_EQUALITY_SQL = silver.with_silver_sql(
    """
SELECT 'model' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'compare' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
""",
    extra_ctes="""
a AS (SELECT order_id AS value, count(*) AS num_rows FROM stg_orders GROUP BY 1),
b AS (SELECT order_id AS value, count(*) AS num_rows FROM stg_payments GROUP BY 1)
""",
)


def _suite_sql(checks: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, f AS failures, f <> 0 AS should_warn, f <> 0 AS should_error "
        f"FROM (SELECT count(*) AS f FROM ({q}))"
        for name, q in checks
    )


def _unique_sql(t: str, c: str) -> str:
    return f"SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"


def _not_null_sql(t: str, c: str) -> str:
    return f"SELECT * FROM {t} WHERE {c} IS NULL"


def _rel_sql(t: str, c: str, p: str, f: str) -> str:
    return f"SELECT * FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL)"


def _accepted_sql(t: str, c: str, values) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"SELECT {c} FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) GROUP BY {c}"


def _un(t: str, c: str) -> list[tuple[str, str]]:
    return [(f"unique_{t}_{c}", _unique_sql(t, c)), (f"not_null_{t}_{c}", _not_null_sql(t, c))]


SILVER_SUITE_BODY = (
    _suite_sql(
        _un("stg_customers", "customer_id")
        + [("not_null_stg_customers_email", _not_null_sql("stg_customers", "email"))]
        + _un("stg_products", "product_id")
        + [("not_null_stg_products_price", _not_null_sql("stg_products", "price"))]
        + _un("stg_orders", "order_id")
        + [
            ("not_null_stg_orders_customer_id", _not_null_sql("stg_orders", "customer_id")),
            ("relationships_stg_orders_customer_id", _rel_sql("stg_orders", "customer_id", "stg_customers", "customer_id")),
            ("accepted_values_stg_orders_status", _accepted_sql("stg_orders", "status", ORDER_STATUSES)),
        ]
        + _un("stg_order_items", "order_item_id")
        + [
            ("not_null_stg_order_items_order_id", _not_null_sql("stg_order_items", "order_id")),
            ("not_null_stg_order_items_product_id", _not_null_sql("stg_order_items", "product_id")),
            ("relationships_stg_order_items_order_id", _rel_sql("stg_order_items", "order_id", "stg_orders", "order_id")),
            ("relationships_stg_order_items_product_id", _rel_sql("stg_order_items", "product_id", "stg_products", "product_id")),
        ]
        + _un("stg_payments", "payment_id")
        + [
            ("not_null_stg_payments_order_id", _not_null_sql("stg_payments", "order_id")),
            ("relationships_stg_payments_order_id", _rel_sql("stg_payments", "order_id", "stg_orders", "order_id")),
            ("accepted_values_stg_payments_payment_method", _accepted_sql("stg_payments", "payment_method", PAYMENT_METHODS)),
            ("accepted_values_stg_payments_payment_status", _accepted_sql("stg_payments", "payment_status", PAYMENT_STATUSES)),
        ]
    )
)
SILVER_CHECKS_SQL = silver.with_silver_sql(SILVER_SUITE_BODY)

GOLD_SUITE_BODY = (
    _suite_sql(
        _un("dim_customer", "customer_key")
        + _un("dim_customer", "customer_id")
        + _un("dim_product", "product_key")
        + _un("dim_product", "product_id")
        + _un("dim_date", "date_key")
        + [("not_null_dim_date_date", _not_null_sql("dim_date", "date"))]
        + _un("fact_sales", "sales_key")
        + [(f"not_null_fact_sales_{c}", _not_null_sql("fact_sales", c)) for c in ("customer_key", "product_key", "date_key", "quantity", "line_amount")]
        + [
            ("relationships_fact_sales_customer_key", _rel_sql("fact_sales", "customer_key", "dim_customer", "customer_key")),
            ("relationships_fact_sales_product_key", _rel_sql("fact_sales", "product_key", "dim_product", "product_key")),
            ("relationships_fact_sales_date_key", _rel_sql("fact_sales", "date_key", "dim_date", "date_key")),
        ]
    )
)
GOLD_CHECKS_SQL = gold.with_star_sql(GOLD_SUITE_BODY)


def _current_sql(name: str) -> str:
    t = RAW_TABLES[name]
    cursor = f"{t.cursor} DESC NULLS LAST, " if t.cursor != t.key else ""
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {t.key} ORDER BY {cursor}"
        f"_extracted_at DESC NULLS LAST, _generation_id DESC NULLS LAST, _raw_id DESC NULLS LAST) AS __rn "
        f"FROM {name} WHERE {t.key} IS NOT NULL) WHERE __rn = 1"
    )


SOURCE_CONSTRAINT_AUDIT_SQL = (
    "WITH "
    + ",\n".join(f"cur_{n[4:]} AS ({_current_sql(n)})" for n in RAW_TABLES)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS constraint_name, count(*) AS violations FROM ({q})"
        for name, q in [
            ("customers_id_not_null", "SELECT 1 FROM raw_customers WHERE customer_id IS NULL"),
            ("products_id_not_null", "SELECT 1 FROM raw_products WHERE product_id IS NULL"),
            ("orders_id_not_null", "SELECT 1 FROM raw_orders WHERE order_id IS NULL"),
            ("payments_id_not_null", "SELECT 1 FROM raw_payments WHERE payment_id IS NULL"),
            ("customers_email_not_null", "SELECT 1 FROM cur_customers WHERE email IS NULL"),
            ("orders_customer_not_null", "SELECT 1 FROM cur_orders WHERE customer_id IS NULL"),
            ("order_items_order_not_null", "SELECT 1 FROM cur_order_items WHERE order_id IS NULL"),
            ("order_items_product_not_null", "SELECT 1 FROM cur_order_items WHERE product_id IS NULL"),
            (
                "customers_email_unique",
                "SELECT 1 FROM cur_customers WHERE email IN (SELECT email FROM cur_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)",
            ),
            ("products_price_nonnegative", "SELECT 1 FROM cur_products WHERE price < 0"),
            ("order_items_quantity_positive", "SELECT 1 FROM cur_order_items WHERE quantity <= 0"),
            ("orders_customer_fk", _rel_sql("cur_orders", "customer_id", "cur_customers", "customer_id")),
            ("order_items_order_fk", _rel_sql("cur_order_items", "order_id", "cur_orders", "order_id")),
            ("order_items_product_fk", _rel_sql("cur_order_items", "product_id", "cur_products", "product_id")),
            ("payments_order_fk", _rel_sql("cur_payments", "order_id", "cur_orders", "order_id")),
        ]
    )
)


def _dup_sql(name: str) -> str:
    t = RAW_TABLES[name]
    src = ", ".join(t.source_columns)
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(DISTINCT {t.key}) FROM {name}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {t.key} FROM {name} WHERE {t.key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT {t.key} FROM (SELECT DISTINCT {src} FROM {name} WHERE {t.key} IS NOT NULL) GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_copies,
       (SELECT count(*) FROM {name} WHERE {t.key} IS NULL) AS null_keys"""


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(n) for n in RAW_TABLES)


def _null_sql(name: str) -> str:
    t = RAW_TABLES[name]
    parts = []
    for f in t.source.fields:
        blanks = f"count(*) FILTER (WHERE trim({f.name}) = '')" if f.dataType.typeName() == "string" else "0"
        parts.append(
            f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS DOUBLE) / count(*) AS null_share FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_REPORT_SQL = "\nUNION ALL\n".join(_null_sql(n) for n in RAW_TABLES)

VALUE_DISTRIBUTION_CHECK_SQL = silver.with_silver_sql("""
SELECT status, orders, share, lower, upper, share >= lower AND share <= upper AS passed FROM (
  SELECT status, count(*) AS orders, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
         CASE status WHEN 'COMPLETED' THEN 0.5 WHEN 'PENDING' THEN 0.0 WHEN 'CANCELLED' THEN 0.0 WHEN 'RETURNED' THEN 0.0 ELSE 0.0 END::DOUBLE AS lower,
         CASE status WHEN 'COMPLETED' THEN 0.95 WHEN 'PENDING' THEN 0.4 WHEN 'CANCELLED' THEN 0.2 WHEN 'RETURNED' THEN 0.15 ELSE 0.0 END::DOUBLE AS upper
  FROM stg_orders GROUP BY status)
""")

ROW_COUNT_VALIDATION_SQL = gold.with_star_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{t}' AS table_name, count(*) AS rows, count(*) >= 1 AS passed FROM {t}"
        for layer, t in [("raw", n) for n in RAW_TABLES]
        + [("silver", n) for n in ("stg_customers", "stg_products", "stg_orders", "stg_order_items", "stg_payments")]
        + [("gold", n) for n in ("dim_customer", "dim_product", "dim_date", "fact_sales")]
    )
)
