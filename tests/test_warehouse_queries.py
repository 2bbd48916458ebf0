"""The analytical queries answered from a built warehouse equal those from the landed tables."""

from __future__ import annotations

import pytest

from martforge import jobs
from martforge.operators.tables import TableStore
from martforge.plans import analytics, warehouse
from martforge.session import new_work_dir
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def store(spark, root):
    s = TableStore(spark, new_work_dir(spark, "test-warehouse"), jobs.RUN_ID)
    warehouse.build_silver(spark, s, root, jobs.T, jobs.AS_OF)
    return s


LINE_QUERIES = ["revenue_by_channel", "monthly_revenue", "daily_revenue", "top_customers",
                "recent_revenue_by_channel", "daily_channel_revenue", "monthly_units",
                "active_customers_by_month", "active_customers_by_month_any_status"]
CART_QUERIES = ["cart_funnel_by_channel", "abandoned_value_by_month", "cart_lines_by_status"]


@pytest.mark.parametrize("name", LINE_QUERIES)
def test_line_queries_from_stored_fact(spark, root, store, name):
    fact = store.read("silver", "fact_order_items")
    got = spark_rows(getattr(analytics, name)(spark, root, lines=fact))
    assert_same_rows(got, spark_rows(getattr(analytics, name)(spark, root)), ordered=True)


@pytest.mark.parametrize("name", CART_QUERIES)
def test_cart_queries_from_stored_fact(spark, root, store, name):
    fact = warehouse.read_silver(store, "fact_cart_items")
    got = spark_rows(getattr(analytics, name)(spark, root, cart_fact=fact))
    assert_same_rows(got, spark_rows(getattr(analytics, name)(spark, root)), ordered=True)


def test_product_queries_from_stored_tables(spark, root, store):
    fact = warehouse.read_silver(store, "fact_order_items")
    dim = warehouse.read_silver(store, "dim_product")
    for q in (analytics.top_products, analytics.category_revenue_by_month):
        got = spark_rows(q(spark, root, lines=fact, products=dim))
        assert_same_rows(got, spark_rows(q(spark, root)), ordered=True)
    pays = warehouse.read_silver(store, "fact_payments")
    assert_same_rows(spark_rows(analytics.payment_status_by_method(spark, root, payments=pays)),
                     spark_rows(analytics.payment_status_by_method(spark, root)), ordered=True)


def test_recent_revenue_prunes_months(spark, root, store):
    fact = store.read("silver", "fact_order_items")
    plan = analytics.recent_revenue_by_channel(spark, root, lines=fact) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan.split("PartitionFilters")[1]
