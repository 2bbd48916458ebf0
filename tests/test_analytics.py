"""Analytical queries against their expected-result SQL at sf0.01."""

from __future__ import annotations

import pytest

from martforge.plans import analytics

SORTED_QUERIES = [
    "revenue_by_channel", "monthly_revenue", "daily_revenue", "top_products",
    "category_revenue_by_month", "active_customers_by_month",
    "active_customers_by_month_any_status", "top_customers", "order_lookup",
    "recent_revenue_by_channel", "daily_channel_revenue", "monthly_units",
    "cart_funnel_by_channel", "abandoned_value_by_month", "cart_lines_by_status", "sales_by_city",
    "payment_status_by_method",
]


def test_distinct_orders_use_no_expand(spark, root):
    plan = analytics.revenue_by_channel(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
