"""Gold marts and the calendar dimension, built from the silver facts.

Marts carry sums, counts and dates only; ratios are derived when read.
Distinct-order counts go through a per-order pre-aggregate: the order-line
fact is grouped to one row per (order, mart key, status class) first, which
runs without a shuffle when the fact is clustered by order, and the mart then
adds plain counts.  Each order has one status, so it falls in exactly one of
the valid, cancelled and returned classes (or none, for other excluded text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.exprs import date_key, is_valid_order, iso_day_of_week, line_value
from martforge.operators.relational import date_spine
from martforge.plans import silver
from martforge.plans.silver import load_time

MONEY_16 = "decimal(16,2)"
MONEY_18 = "decimal(18,2)"


def _status_split(per_order_rows: DataFrame, keys: list[str], items_name: str) -> DataFrame:
    """Valid measures plus cancelled/returned counts and revenue per mart key."""
    valid = F.col("__valid")
    st = F.col("order_status")

    def s(c: str, cond: Column = valid) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))

    return per_order_rows.groupBy(*keys).agg(
        F.count_if(valid).cast("int").alias("total_orders"),
        s("qty").cast("bigint").alias(items_name),
        s("line_taxable").cast(MONEY_16).alias("gross_revenue"),
        s("discount_line").cast(MONEY_16).alias("total_discount"),
        s("gst_line_total").cast(MONEY_16).alias("total_tax"),
        s("line_total").cast(MONEY_16).alias("net_revenue"),
        F.count_if(st == "CANCELLED").cast("int").alias("cancelled_orders"),
        s("line_total", st == "CANCELLED").cast(MONEY_16).alias("cancelled_revenue"),
        F.count_if(st == "RETURNED").cast("int").alias("returned_orders"),
        s("line_total", st == "RETURNED").cast(MONEY_16).alias("returned_revenue"))


def _per_order(fact: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (order, keys) with its line sums; the status is the header's."""
    return (fact.groupBy("order_id", "order_status", *keys)
            .agg(F.sum("qty").alias("qty"), F.sum("line_taxable").alias("line_taxable"),
                 F.sum("discount_line").alias("discount_line"),
                 F.sum("gst_line_total").alias("gst_line_total"),
                 F.sum("line_total").alias("line_total"))
            .withColumn("__valid", is_valid_order("order_status")))


# --------------------------------------------------------------------------- calendar

def time_bounds(order_facts: DataFrame, cart_facts: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: earliest and latest of the order, cart and payment times (NULLs ignored)."""
    parts = [
        order_facts.agg(F.min("order_datetime").alias("lo"), F.max("order_datetime").alias("hi")),
        cart_facts.agg(F.least(F.min("cart_created_at"), F.min("cart_updated_at"),
                               F.min("abandoned_at")).alias("lo"),
                       F.greatest(F.max("cart_created_at"), F.max("cart_updated_at"),
                                  F.max("abandoned_at")).alias("hi")),
        payments.agg(F.min("paid_at").alias("lo"), F.max("paid_at").alias("hi")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar_rows(days: DataFrame, loaded_at=None) -> DataFrame:
    """Calendar attributes of each ``full_date``."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"), F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"), load_time(loaded_at).alias("_loaded_at"))


def dim_date(order_facts: DataFrame, cart_facts: DataFrame, payments: DataFrame,
             existing: DataFrame | None = None, loaded_at=None) -> DataFrame:
    """Every day of every whole year spanned by the facts; existing days are kept as they are."""
    b = time_bounds(order_facts, cart_facts, payments).select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("lo"),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("hi"))
    new = calendar_rows(date_spine(b, "lo", "hi"), loaded_at)
    if existing is None:
        return new
    missing = new.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.unionByName(missing)


# --------------------------------------------------------------------------- marts

def daily_sales_summary(fact: DataFrame, loaded_at=None) -> DataFrame:
    """Per (order date, channel): valid totals and the cancelled / returned split."""
    f = fact.withColumn("order_date", F.to_date("order_datetime"))
    out = _status_split(_per_order(f, ["order_date", "channel"]), ["order_date", "channel"],
                        "total_items_sold")
    return out.select(date_key("order_date").alias("date_key"), "order_date", "channel",
                      "total_orders", "total_items_sold", "gross_revenue", "total_discount",
                      "total_tax", "net_revenue", "cancelled_orders", "cancelled_revenue",
                      "returned_orders", "returned_revenue",
                      load_time(loaded_at).alias("_loaded_at"))


def product_performance(fact: DataFrame, products: DataFrame, loaded_at=None) -> DataFrame:
    """Per (order date, variant): daily sales measures plus product, category and brand names.

    Aggregated before the join to the product dimension, so a best-selling
    variant collapses to one row per day before it meets the dimension.
    Variants missing from the dimension are kept with NULL names.
    """
    f = fact.withColumn("order_date", F.to_date("order_datetime"))
    agg = _status_split(_per_order(f, ["order_date", "variant_id"]), ["order_date", "variant_id"],
                        "units_sold")
    dim = products.select("variant_id", "product_id", "product_name", "category_name",
                          "brand_name")
    out = agg.join(dim, "variant_id", "left")
    return out.select(date_key("order_date").alias("date_key"), "order_date", "variant_id",
                      "product_id", "product_name", "category_name", "brand_name", "units_sold",
                      "total_orders", "gross_revenue", "total_discount", "total_tax",
                      "net_revenue", "cancelled_orders", "cancelled_revenue", "returned_orders",
                      "returned_revenue", load_time(loaded_at).alias("_loaded_at"))


def customer_summary(customers: DataFrame, fact: DataFrame, loaded_at=None) -> DataFrame:
    """One row per customer, buyers or not: valid totals, first/last order dates, status split.

    Guest lines are dropped before the shuffle on ``customer_id``; the fact is
    aggregated to one row per customer before the join.
    """
    f = fact.filter(F.col("customer_id").isNotNull()).withColumn("order_date",
                                                               F.to_date("order_datetime"))
    po = _per_order(f, ["customer_id", "order_date"])
    valid = F.col("__valid")
    st = F.col("order_status")

    def s(c: str, cond: Column = valid) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))

    agg = po.groupBy("customer_id").agg(
        F.count_if(valid).cast("int").alias("total_orders"),
        s("qty").cast("bigint").alias("total_items"),
        s("line_total").cast(MONEY_16).alias("net_revenue"),
        F.min(F.when(valid, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(valid, F.col("order_date"))).alias("last_order_date"),
        F.count_if(st == "CANCELLED").cast("int").alias("cancelled_orders"),
        s("line_total", st == "CANCELLED").cast(MONEY_16).alias("cancelled_revenue"),
        F.count_if(st == "RETURNED").cast("int").alias("returned_orders"),
        s("line_total", st == "RETURNED").cast(MONEY_16).alias("returned_revenue"))
    c = customers.select("customer_id", "full_name")
    out = c.join(agg, "customer_id", "left")

    def z(name: str, t: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(t).alias(name)

    return out.select("customer_id", "full_name", z("total_orders", "int"),
                      z("total_items", "bigint"), z("net_revenue", MONEY_16), "first_order_date",
                      "last_order_date", z("cancelled_orders", "int"),
                      z("cancelled_revenue", MONEY_16), z("returned_orders", "int"),
                      z("returned_revenue", MONEY_16), load_time(loaded_at).alias("_loaded_at"))


def carts_at_grain(cart_fact: DataFrame) -> DataFrame:
    """One row per cart with its attributes, item count and value.

    Accepts cart lines, or carts already summed (``items`` and ``cart_value``).
    """
    summed = "cart_value" in cart_fact.columns
    items = F.sum("items") if summed else F.sum("qty")
    value = F.sum("cart_value") if summed else F.sum(line_value())
    return cart_fact.groupBy("cart_id").agg(
        F.max("cart_status").alias("cart_status"), F.max("channel").alias("channel"),
        F.max("cart_created_at").alias("cart_created_at"),
        F.max("converted_order_id").alias("converted_order_id"),
        items.alias("items"), value.alias("cart_value"))


def cart_funnel(cart_fact: DataFrame, loaded_at=None) -> DataFrame:
    """Per (cart creation date, channel): carts by current status, items and values."""
    carts = carts_at_grain(cart_fact).withColumn("cart_date", F.to_date("cart_created_at"))
    st = F.col("cart_status")

    def v(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("cart_value"))), F.lit(0)).cast(MONEY_18)

    out = carts.groupBy("cart_date", "channel").agg(
        F.count(F.lit(1)).cast("int").alias("total_carts"),
        F.count_if(st == "ACTIVE").cast("int").alias("active_carts"),
        F.count_if(st == "ABANDONED").cast("int").alias("abandoned_carts"),
        F.count_if(st == "CONVERTED").cast("int").alias("converted_carts"),
        F.count_if((st == "CONVERTED") & F.col("converted_order_id").isNotNull())
        .cast("int").alias("converted_carts_linked"),
        F.count_if(st == "EXPIRED").cast("int").alias("expired_carts"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items_in_carts"),
        v(F.lit(True)).alias("cart_value"),
        v(st == "ABANDONED").alias("abandoned_cart_value"),
        v(st == "CONVERTED").alias("converted_cart_value"))
    return out.select(date_key("cart_date").alias("date_key"), "cart_date", "channel",
                      "total_carts", "active_carts", "abandoned_carts", "converted_carts",
                      "converted_carts_linked", "expired_carts", "items_in_carts", "cart_value",
                      "abandoned_cart_value", "converted_cart_value",
                      load_time(loaded_at).alias("_loaded_at"))


def orders_with_lines(fact: DataFrame) -> DataFrame:
    """One row per order that has lines: its date and channel (no multiplication by lines)."""
    return fact.groupBy("order_id").agg(F.to_date(F.max("order_datetime")).alias("order_date"),
                                        F.max("channel").alias("channel"))


def payment_summary(payments: DataFrame, fact: DataFrame, loaded_at=None) -> DataFrame:
    """Per (order date, order channel, payment method): counts and amounts by status."""
    orders = orders_with_lines(fact)
    p = payments.select("order_id", "payment_method", "payment_status", "amount")
    j = p.join(orders, "order_id", "inner")
    st = F.col("payment_status")

    def amt(cond: Column | None) -> Column:
        x = F.col("amount") if cond is None else F.when(cond, F.col("amount"))
        return F.coalesce(F.sum(x), F.lit(0)).cast(MONEY_18)

    out = j.groupBy("order_date", "channel", "payment_method").agg(
        F.count(F.lit(1)).cast("int").alias("total_payments"),
        F.count_if(st == "SUCCESS").cast("int").alias("success_payments"),
        F.count_if(st == "FAILED").cast("int").alias("failed_payments"),
        F.count_if(st == "PENDING").cast("int").alias("pending_payments"),
        F.count_if(st == "REFUNDED").cast("int").alias("refunded_payments"),
        amt(None).alias("total_amount"), amt(st == "SUCCESS").alias("success_amount"),
        amt(st == "FAILED").alias("failed_amount"), amt(st == "PENDING").alias("pending_amount"),
        amt(st == "REFUNDED").alias("refunded_amount"))
    return out.select(date_key("order_date").alias("date_key"), "order_date", "channel",
                      "payment_method", "total_payments", "success_payments", "failed_payments",
                      "pending_payments", "refunded_payments", "total_amount", "success_amount",
                      "failed_amount", "pending_amount", "refunded_amount",
                      load_time(loaded_at).alias("_loaded_at"))


# --------------------------------------------------------------------------- from landed tables
#
# Built lazily from the landed tables, the marts start from the order grain:
# lines are summed per order (and variant, where the mart needs it) before
# they meet the order header, so no order's lines ever move as one group.

MART_HEADER = ("order_datetime", "order_status", "channel", "customer_id")


def _order_grain(spark: SparkSession, root: str, line_keys=()) -> DataFrame:
    from martforge.plans.current import ALL_LINE_SUMS, order_totals
    return order_totals(spark, root, line_keys, ALL_LINE_SUMS, MART_HEADER)


def gold_dim_date(spark: SparkSession, root: str, existing: DataFrame | None = None,
                  loaded_at=None) -> DataFrame:
    from martforge.plans.current import cart_totals
    carts = cart_totals(spark, root, ["created_at", "updated_at", "abandoned_at"])
    carts = carts.withColumnsRenamed({"created_at": "cart_created_at",
                                      "updated_at": "cart_updated_at"})
    return dim_date(_order_grain(spark, root), carts,
                    silver.silver_fact_payments(spark, root, loaded_at), existing, loaded_at)


def gold_daily_sales_summary(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return daily_sales_summary(_order_grain(spark, root), loaded_at)


def gold_product_performance(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    from martforge.plans.current import current
    from martforge.sources.landed import scan_table
    names = silver.product_names(current(spark, root, "product_variants"),
                                 current(spark, root, "products"),
                                 scan_table(spark, root, "categories"),
                                 scan_table(spark, root, "brands"))
    return product_performance(_order_grain(spark, root, ("variant_id",)), names, loaded_at)


def gold_customer_summary(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    from martforge.plans.current import current
    customers = current(spark, root, "customers").withColumn(
        "full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    return customer_summary(customers, _order_grain(spark, root), loaded_at)


def gold_cart_funnel(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    from martforge.plans.current import cart_totals
    carts = cart_totals(spark, root, ["cart_status", "channel", "created_at",
                                      "converted_order_id"])
    return cart_funnel(carts.withColumnRenamed("created_at", "cart_created_at"), loaded_at)


def gold_payment_summary(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return payment_summary(silver.silver_fact_payments(spark, root, loaded_at),
                           _order_grain(spark, root), loaded_at)
