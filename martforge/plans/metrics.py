"""Reporting metrics read from the gold marts.

Every rate is a ratio of sums, never an average of ratios.  Ratios are
rounded half away from zero with exact integer arithmetic, so that a value
lying exactly on a half cent rounds the way a decimal database rounds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_ratio(num: Column, num_scale: int, den: Column, scale: int = 2,
                factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` half away from zero; NULL for a 0 or NULL denominator.

    ``num`` is a decimal with ``num_scale`` places (or an integer with 0) and
    ``den`` an integer count.  With n = factor * num * 10^scale and d = den
    both integers, the rounded quotient is q = (2|n| + |d|) div 2|d|, computed
    as an exact multiple divided exactly, so no intermediate rounding occurs.
    """
    shift = scale - num_scale
    n = (num * F.lit(10 ** num_scale)).cast("decimal(38,0)") * F.lit(factor)
    d = F.when(den != 0, den).cast("decimal(38,0)")
    if shift >= 0:
        n = n * F.lit(10 ** shift)
    else:
        d = d * F.lit(10 ** (-shift))
    top = F.abs(n) * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    q = (top - F.pmod(top, bottom)) / bottom
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(10 ** scale)
    return value.cast(f"decimal(38,{scale})")


def average_order_value_by_channel(daily_sales: DataFrame) -> DataFrame:
    """Valid net revenue over valid orders per channel, sorted by the average, highest first."""
    out = daily_sales.groupBy("channel").agg(
        F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"))
    out = out.withColumn("avg_order_value",
                         exact_ratio(F.col("net_revenue"), 2, F.col("total_orders")))
    return out.orderBy(F.col("avg_order_value").desc_nulls_last(), "channel")


def average_order_value_by_customer(customer_summary: DataFrame) -> DataFrame:
    """Each customer's valid net revenue over valid orders; NULL without valid orders."""
    return customer_summary.select(
        "customer_id", "total_orders", "net_revenue",
        exact_ratio(F.col("net_revenue"), 2, F.col("total_orders")).alias("avg_order_value"))


def revenue_by_calendar_month(daily_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Valid net revenue per 'YYYY-MM' label, rounded to whole units."""
    j = daily_sales.select("date_key", "net_revenue").join(
        calendar.select("date_key", "year_month"), "date_key", "inner")
    out = j.groupBy("year_month").agg(
        F.round(F.sum("net_revenue"), 0).cast("decimal(38,0)").alias("revenue"))
    return out.orderBy("year_month")


def cart_conversion_rates(cart_funnel: DataFrame) -> DataFrame:
    """Conversion, abandonment and expiry percentages of all carts, per channel."""
    out = cart_funnel.groupBy("channel").agg(
        F.sum("total_carts").cast("bigint").alias("total_carts"),
        F.sum("converted_carts").alias("c"), F.sum("abandoned_carts").alias("a"),
        F.sum("expired_carts").alias("e"))
    t = F.col("total_carts")
    return out.select(
        "channel", "total_carts",
        exact_ratio(F.col("c"), 0, t, 2, 100).alias("conversion_pct"),
        exact_ratio(F.col("a"), 0, t, 2, 100).alias("abandonment_pct"),
        exact_ratio(F.col("e"), 0, t, 2, 100).alias("expiry_pct")).orderBy("channel")


def _top_groups(product_perf: DataFrame, by: str, k: int) -> DataFrame:
    out = product_perf.groupBy(by).agg(
        F.sum("units_sold").cast("bigint").alias("units"),
        F.round(F.sum("net_revenue"), 0).cast("decimal(38,0)").alias("revenue"))
    return out.orderBy(F.col("revenue").desc(), F.col(by).asc_nulls_last()).limit(k)


def top_categories(product_perf: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the most valid revenue (rounded), ties by name."""
    return _top_groups(product_perf, "category_name", k)


def top_brands(product_perf: DataFrame, k: int = 5) -> DataFrame:
    """The k brand names (as stored) with the most valid revenue (rounded), ties by name."""
    return _top_groups(product_perf, "brand_name", k)


def payment_success_rates(payment_summary: DataFrame) -> DataFrame:
    """Success and failure shares of all payments per method."""
    out = payment_summary.groupBy("payment_method").agg(
        F.sum("total_payments").cast("bigint").alias("total_payments"),
        F.sum("success_payments").alias("s"), F.sum("failed_payments").alias("f"))
    t = F.col("total_payments")
    return out.select("payment_method", "total_payments",
                      exact_ratio(F.col("s"), 0, t, 2, 100).alias("success_pct"),
                      exact_ratio(F.col("f"), 0, t, 2, 100).alias("failure_pct")
                      ).orderBy("payment_method")


def customer_recency(customer_summary: DataFrame, as_of) -> DataFrame:
    """Whole days from each customer's last valid order to ``as_of``."""
    a = F.lit(as_of).cast("date")
    return customer_summary.select(
        "customer_id", "last_order_date",
        F.datediff(a, F.col("last_order_date")).cast("int").alias("days_since_last_order"))


def never_bought_customers(customer_summary: DataFrame) -> DataFrame:
    """Customers with no orders at all, those with only cancelled or returned orders, and all."""
    t, c, r = F.col("total_orders"), F.col("cancelled_orders"), F.col("returned_orders")
    return customer_summary.agg(
        F.count_if((t == 0) & (c == 0) & (r == 0)).alias("never_bought"),
        F.count_if((t == 0) & ((c + r) > 0)).alias("only_cancelled_or_returned"),
        F.count(F.lit(1)).alias("customers"))


def unlinked_conversions(cart_funnel: DataFrame) -> DataFrame:
    """Converted carts, those carrying an order id, and the difference, per channel."""
    out = cart_funnel.groupBy("channel").agg(
        F.sum("converted_carts").cast("bigint").alias("converted_carts"),
        F.sum("converted_carts_linked").cast("bigint").alias("linked"))
    return out.withColumn("unlinked", F.col("converted_carts") - F.col("linked")).orderBy("channel")


def sales_by_attribute(product_perf: DataFrame, variant_attributes: DataFrame,
                       attribute_name: str) -> DataFrame:
    """Units and valid revenue by the value of one variant attribute (e.g. size).

    Values that differ only in case or outer spaces are one value, shown in its first spelling.

    The attribute table is filtered to the one attribute first, so a variant
    with several attributes is not counted several times.  The mart is
    aggregated per variant before the join.
    """
    attrs = (variant_attributes.filter(F.col("attribute_name") == attribute_name)
             .select("variant_id", "value_text"))
    per_variant = product_perf.groupBy("variant_id").agg(
        F.sum("units_sold").alias("units"), F.sum("net_revenue").alias("revenue"))
    j = per_variant.join(attrs, "variant_id", "inner")
    out = j.groupBy(F.lower(F.trim("value_text"))).agg(
        F.min(F.trim("value_text")).alias("value_text"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return out.select(F.lit(attribute_name).alias("attribute_name"), "value_text", "units",
                      "revenue").orderBy("value_text")


def run_log_summary(etl_log: DataFrame) -> DataFrame:
    """Load runs by layer and final status, from the audit log's latest event per attempt."""
    return (etl_log.groupBy("layer", "status").agg(F.count(F.lit(1)).alias("runs"))
            .orderBy("layer", "status"))
