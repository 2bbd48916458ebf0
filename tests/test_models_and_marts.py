"""Silver models, gold marts and reports against their expected-result SQL at sf0.01."""

from __future__ import annotations

import pytest

from martforge import jobs

UNORDERED = [
    "silver_dim_customer_address", "silver_dim_customer", "silver_dim_product",
    "silver_fact_order_items", "silver_fact_payments", "silver_fact_cart_items",
    "gold_dim_date", "gold_daily_sales_summary", "gold_product_performance",
    "gold_customer_summary", "gold_cart_funnel", "gold_payment_summary",
    "average_order_value_by_customer", "customer_recency", "never_bought_customers",
]
ORDERED = [
    "average_order_value_by_channel", "revenue_by_calendar_month", "cart_conversion_rates",
    "unlinked_conversions", "top_categories", "top_brands", "payment_success_rates",
]


def test_schema_of_daily_sales_summary(spark, root):
    df = jobs.gold_daily_sales_summary(spark, root)
    types = dict(df.dtypes)
    assert types["date_key"] == "int" and types["total_orders"] == "int"
    assert types["net_revenue"] == "decimal(16,2)" and types["_loaded_at"] == "timestamp_ntz"


def test_marts_reconcile_with_silver(spark, root):
    rows = jobs.reconcile_marts(spark, root).collect()
    assert {r.check for r in rows} == {"daily_sales", "product_performance", "customer_summary",
                                       "guest_revenue", "cart_value", "payments"}
    assert all(r.ok for r in rows), rows


def test_payment_orphans_are_reported(spark, root):
    rows = {r.check: r for r in jobs.check_references(spark, root).collect()}
    assert rows["payments.order_id"].orphans > 0
    assert all(rows[c].ok for c in rows if c.endswith("date_key"))


def test_rebuild_on_unchanged_input_changes_no_table(spark, root):
    rows = {r.table_name: r.same for r in jobs.check_rerun_stable(spark, root).collect()}
    assert len(rows) == 12 and all(rows.values()), rows


def test_raw_and_rollup_results_compare_equal(spark, root):
    r = jobs.compare_results(spark, root).collect()[0]
    assert r.same and r.rows_a == r.rows_b > 0
