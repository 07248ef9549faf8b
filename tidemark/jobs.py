"""Every runnable job of the library by name, each taking (spark, source_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import bronze, bronze_audit, customers, delivery, differences, discovery, drift, feed_fields, gold
from tidemark.plans import maintenance, products, quality, reconcile, refresh, reports, silver, transforms, workload
from tidemark.sources import customer_csv, product_feed
from tidemark.streaming import upsert, visits

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Bronze and the sync log
    "bronze_full_refresh": bronze.bronze_full_refresh_job,
    "cursor_backfill": bronze.cursor_backfill_job,
    "orders_as_of": bronze.orders_as_of_job,
    "order_status_changes": bronze.order_status_changes_job,
    "load_audit": bronze_audit.load_audit_job,
    "late_row_report": bronze_audit.late_row_report_job,
    # Loaders
    "ingest_product_feed": product_feed.ingest_product_feed_job,
    "ingest_customer_csv": customer_csv.ingest_customer_csv_job,
    # Silver and Gold
    "silver_customers": silver.silver_customers_job,
    "silver_products": silver.silver_products_job,
    "silver_orders": silver.silver_orders_job,
    "silver_order_items": silver.silver_order_items_job,
    "silver_payments": silver.silver_payments_job,
    "dim_customer": gold.dim_customer_job,
    "dim_product": gold.dim_product_job,
    "dim_date": gold.dim_date_job,
    "fact_sales": gold.fact_sales_job,
    "customer_history": customers.customer_history_job,
    "medallion_refresh": refresh.medallion_refresh_job,
    "incremental_refresh": refresh.incremental_refresh_job,
    # Streams; their source is the landing folder of one table
    "orders_stream": upsert.orders_stream,
    "order_items_stream": upsert.order_items_stream,
    "payments_stream": upsert.payments_stream,
    "customers_stream": upsert.customers_stream,
    "visits_stream": visits.visits_from_landing,
    # Data tests, audits and reconciliation
    "check_expression_is_true": quality.check_expression_is_true_job,
    "check_unique_combination": quality.check_unique_combination_job,
    "check_at_least_one": quality.check_at_least_one_job,
    "check_not_constant": quality.check_not_constant_job,
    "check_not_empty_string": quality.check_not_empty_string_job,
    "check_not_null_proportion": quality.check_not_null_proportion_job,
    "check_relationships_where": quality.check_relationships_where_job,
    "check_not_accepted_values": quality.check_not_accepted_values_job,
    "check_sequential_values": quality.check_sequential_values_job,
    "check_mutually_exclusive_ranges": quality.check_mutually_exclusive_ranges_job,
    "check_accepted_range": quality.check_accepted_range_job,
    "check_recency": quality.check_recency_job,
    "check_columns_equal": quality.check_columns_equal_job,
    "check_equal_rowcount": quality.check_equal_rowcount_job,
    "check_fewer_rows_than": quality.check_fewer_rows_than_job,
    "check_equality": quality.check_equality_job,
    "check_cardinality_equality": quality.check_cardinality_equality_job,
    "silver_checks": quality.silver_checks_job,
    "gold_checks": quality.gold_checks_job,
    "source_constraint_audit": quality.source_constraint_audit_job,
    "duplicate_report": quality.duplicate_report_job,
    "null_report": quality.null_report_job,
    "value_distribution_check": quality.value_distribution_check_job,
    "row_count_validation": quality.row_count_validation_job,
    "reconcile_source_target": reconcile.reconcile_source_target_job,
    "reconcile_order_totals": reconcile.reconcile_order_totals_job,
    # Reports
    "total_sales": reports.total_sales_job,
    "total_orders": reports.total_orders_job,
    "total_customers": reports.total_customers_job,
    "sales_trend": reports.sales_trend_job,
    "sales_trend_daily": reports.sales_trend_daily_job,
    "sales_trend_quarterly": reports.sales_trend_quarterly_job,
    "sales_trend_yearly": reports.sales_trend_yearly_job,
    "product_performance": reports.product_performance_job,
    "top_products": reports.top_products_job,
    "customer_sales_summary": reports.customer_sales_summary_job,
    "sales_by_country_month": reports.sales_by_country_month_job,
    "payment_status_pivot": reports.payment_status_pivot_job,
    "order_payment_balance": reports.order_payment_balance_job,
    "refund_rate_by_category": reports.refund_rate_by_category_job,
    "approx_distinct_buyers": reports.approx_distinct_buyers_job,
    "approx_order_value_quantiles": reports.approx_order_value_quantiles_job,
    "cohort_retention": customers.cohort_retention_job,
    "receivables_ageing": customers.receivables_ageing_job,
    "customer_identity_groups": customers.customer_identity_groups_job,
    "products_bought_together": products.products_bought_together_job,
    "price_variance": products.price_variance_job,
    "nearest_depot": delivery.nearest_depot_job,
    "source_difference_ranges": differences.source_difference_ranges_job,
    "match_misspelled_customers": customers.match_misspelled_customers_job,
    "discover_references": discovery.discover_references_job,
    "discover_keys": discovery.discover_keys_job,
    "load_profile_drift": drift.load_profile_drift_job,
    "sales_cube": reports.sales_cube_job,
    "open_orders_over_time": workload.open_orders_over_time_job,
    "product_feed_fields": feed_fields.product_feed_fields_job,
    # Maintenance and general transforms
    "refresh_product_catalog": products.refresh_product_catalog_job,
    "apply_order_item_edits": maintenance.apply_order_item_edits_job,
    "reprice_lines": maintenance.reprice_lines_job,
    "rollup_order_totals": maintenance.rollup_order_totals_job,
    "scan_by_pattern": transforms.scan_by_pattern_job,
    "union_relations": transforms.union_relations_job,
    "select_star": transforms.select_star_job,
    "blank_to_null": transforms.blank_to_null_job,
    "unpivot": transforms.unpivot_job,
    "histogram": transforms.histogram_job,
    "column_values": transforms.column_values_job,
    "date_spine": transforms.date_spine_job,
    "url_host_counts": transforms.url_host_counts_job,
    "url_path_counts": transforms.url_path_counts_job,
    "url_parameter_counts": transforms.url_parameter_counts_job,
}
