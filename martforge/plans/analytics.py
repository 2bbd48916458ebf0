"""Analytical queries over the order, cart and payment facts.

Each public function takes ``(spark, root)`` where ``root`` is the folder of
landed tables, and returns a lazy DataFrame.  Optional ``lines``,
``cart_fact``, ``payments`` and ``products`` arguments take the stored silver
tables instead, so a warehouse answers the same queries from its facts
(month-partitioned, so time-bounded queries prune months) without rebuilding
current rows from the landed versions.

Plan shape: order lines are deduplicated and joined on ``order_id``, so they
arrive hash-partitioned by order.  Distinct-order counts are computed by first
grouping to one row per (order, output key) - which needs no shuffle because
the data is already clustered by order - and then counting rows in a second,
map-side-combined aggregate.  This replaces Spark's ``Expand``-based distinct
aggregation with plain sums and keeps hot keys (a reseller, a best-selling
variant) from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.exprs import is_valid_order, line_value, month_start, to_day
from martforge.operators.places import with_places
from martforge.plans.current import cart_totals, current, fact_to_order_grain, order_totals


# --------------------------------------------------------------------------- helpers

def valid_lines(lines: DataFrame) -> DataFrame:
    """Order lines whose order status is neither CANCELLED nor RETURNED (exact match)."""
    return lines.filter(is_valid_order("order_status"))


def product_dimension(spark: SparkSession, root: str, with_category: bool = False) -> DataFrame:
    """Current variants joined to current products (inner), optionally with category names."""
    variants = current(spark, root, "product_variants", ["product_id"])
    products = current(spark, root, "products", ["product_name", "category_id"])
    dim = variants.join(products, "product_id", "inner")
    if with_category:
        cats = spark_categories(spark, root)
        dim = dim.join(cats, "category_id", "left")
    return dim


def spark_categories(spark: SparkSession, root: str) -> DataFrame:
    from martforge.sources.landed import scan_table
    return scan_table(spark, root, "categories", ["category_id", "category_name"])


def _orders(spark: SparkSession, root: str, lines: DataFrame | None = None,
            line_keys: tuple[str, ...] = ()) -> DataFrame:
    """Order grain: one row per (order, ``line_keys``) with its units, revenue and line count.

    Built from the landed tables (lines summed per order before meeting the
    header) or, when ``lines`` is given, from a stored line fact.
    """
    if lines is not None:
        return fact_to_order_grain(lines, line_keys)
    return order_totals(spark, root, line_keys)


def _orders_units_revenue(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Orders, units and net revenue per header-level key, from the order grain."""
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(22,2)").alias("net_revenue"))


# --------------------------------------------------------------------------- order queries

def revenue_by_channel(spark: SparkSession, root: str,
                       lines: DataFrame | None = None) -> DataFrame:
    """Valid revenue, units and distinct orders per channel (as stored)."""
    out = _orders_units_revenue(valid_lines(_orders(spark, root, lines)), ["channel"])
    return out.select("channel", "orders", "units", "net_revenue").orderBy("channel")


def monthly_revenue(spark: SparkSession, root: str,
                    lines: DataFrame | None = None) -> DataFrame:
    """Valid net revenue and distinct orders per calendar month of the order time."""
    orders = valid_lines(_orders(spark, root, lines))
    orders = orders.withColumn("month", month_start("order_datetime"))
    out = _orders_units_revenue(orders, ["month"])
    return out.select("month", "net_revenue", "orders").orderBy("month")


def daily_revenue(spark: SparkSession, root: str,
                  lines: DataFrame | None = None) -> DataFrame:
    """Valid net revenue and distinct orders per calendar day of the order time."""
    orders = valid_lines(_orders(spark, root, lines)).withColumn("day", to_day("order_datetime"))
    out = _orders_units_revenue(orders, ["day"])
    return out.select("day", "net_revenue", "orders").orderBy("day")


def top_products(spark: SparkSession, root: str, k: int = 10, lines: DataFrame | None = None,
                 products: DataFrame | None = None) -> DataFrame:
    """The k product names with the highest valid net revenue (ties by name)."""
    per = valid_lines(_orders(spark, root, lines, ("variant_id",)))
    by_variant = per.groupBy("variant_id").agg(F.sum("qty").alias("units"),
                                               F.sum("line_total").alias("net_revenue"))
    dim = products if products is not None else product_dimension(spark, root)
    named = by_variant.join(dim.select("variant_id", "product_name"), "variant_id", "inner")
    out = named.groupBy("product_name").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"))
    return out.orderBy(F.col("net_revenue").desc(), F.col("product_name").asc_nulls_last()).limit(k)


def category_revenue_by_month(spark: SparkSession, root: str, lines: DataFrame | None = None,
                              products: DataFrame | None = None) -> DataFrame:
    """Valid net revenue per (month, category); unknown categories form a NULL group."""
    per = valid_lines(_orders(spark, root, lines, ("variant_id",)))
    per = per.withColumn("month", month_start("order_datetime"))
    by_variant = per.groupBy("month", "variant_id").agg(F.sum("line_total").alias("net_revenue"))
    dim = products if products is not None else product_dimension(spark, root, with_category=True)
    dim = dim.select("variant_id", "category_name")
    out = (by_variant.join(dim, "variant_id", "inner")
           .groupBy("month", "category_name")
           .agg(F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")))
    return out.orderBy("month", F.col("category_name").asc_nulls_last())


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders, units and net revenue per city of the delivery address.

    The address counts whoever it belongs to; orders with an unknown one form a NULL city.
    """
    orders = valid_lines(order_totals(spark, root, header_columns=("order_status", "shipping_address_id")))
    cities = current(spark, root, "customer_addresses", ["city_id"])
    placed = orders.join(cities, orders["shipping_address_id"] == cities["address_id"], "left")
    out = _orders_units_revenue(placed, ["city_id"])
    return out.orderBy(F.col("net_revenue").desc(), F.col("city_id").asc_nulls_last())


def active_customers_by_month(spark: SparkSession, root: str, valid_only: bool = True,
                              lines: DataFrame | None = None) -> DataFrame:
    """Distinct registered customers per month of the order time (guests not counted)."""
    orders = _orders(spark, root, lines)
    if valid_only:
        orders = valid_lines(orders)
    orders = orders.withColumn("month", month_start("order_datetime"))
    pairs = orders.groupBy("month", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    out = pairs.groupBy("month").agg(F.count("customer_id").alias("active_customers"))
    return out.orderBy("month")


def active_customers_by_month_any_status(spark: SparkSession, root: str,
                                         lines: DataFrame | None = None) -> DataFrame:
    """As ``active_customers_by_month`` but counting order lines of every status."""
    return active_customers_by_month(spark, root, valid_only=False, lines=lines)


def top_customers(spark: SparkSession, root: str, k: int = 100,
                  lines: DataFrame | None = None) -> DataFrame:
    """The k customers with the highest lifetime valid revenue; guests form one NULL group."""
    out = _orders_units_revenue(valid_lines(_orders(spark, root, lines)), ["customer_id"])
    out = out.select("customer_id", F.col("net_revenue").alias("lifetime_revenue"), "orders")
    return out.orderBy(F.col("lifetime_revenue").desc(),
                       F.col("customer_id").asc_nulls_last()).limit(k)


SAMPLE_OFFSET = 500_000


def sample_order(spark: SparkSession, root: str, offset: int = SAMPLE_OFFSET) -> int | None:
    """The order of the line at ``offset`` when all lines are sorted by order, or of the last line."""
    headers = current(spark, root, "shop_orders", ["order_datetime"]).select("order_id")
    lines = current(spark, root, "order_items", ["order_id"]).join(headers, "order_id", "left_semi")
    placed = with_places(lines.select("order_id", "order_item_id"), ["order_id", "order_item_id"])
    found = placed.filter(F.col("place") <= offset).agg(F.max_by("order_id", "place")).first()
    return found[0]


def order_lookup(spark: SparkSession, root: str, order_id=None) -> DataFrame:
    """All lines of one order, any status, sorted by variant.

    Only line ids that ever referenced the order are deduplicated.  Their id
    span is read first (one small aggregate over a scan filtered on the order
    id) and passed as literal bounds, so both scans of the line table are
    pruned by Parquet statistics: ids rise with creation time, so the lines
    of one order sit in few row groups.
    """
    from martforge.operators.relational import earliest_per_key, latest_per_key
    from martforge.sources.landed import scan_table
    if order_id is None:
        order_id = sample_order(spark, root)
    oid = F.lit(order_id).cast("bigint")
    raw_items = scan_table(spark, root, "order_items")
    cand = raw_items.filter(F.col("order_id") == oid).select("order_item_id")
    lo, hi = cand.agg(F.min("order_item_id"), F.max("order_item_id")).first()
    if lo is not None:
        span = raw_items.filter(F.col("order_item_id").between(lo, hi))
        items = earliest_per_key(span.join(cand.distinct(), "order_item_id", "left_semi"),
                                 ["order_item_id"])
    else:
        items = raw_items.limit(0)
    items = items.filter(F.col("order_id") == oid).select("order_id", "variant_id", "qty",
                                                          "line_total")
    raw_headers = scan_table(spark, root, "shop_orders").filter(F.col("order_id") == oid)
    headers = latest_per_key(raw_headers, ["order_id"])
    headers = headers.select("order_id", "order_number", "order_status", "channel")
    out = items.join(headers, "order_id", "inner")
    return out.select("order_number", "order_status", "channel", "variant_id", "qty",
                      "line_total").orderBy("variant_id", "qty", "line_total")


def recent_revenue_by_channel(spark: SparkSession, root: str, days: int = 7,
                              lines: DataFrame | None = None) -> DataFrame:
    """Valid revenue and orders per channel at or after (latest order time - days).

    The anchor is taken over orders of every status that have lines and is
    evaluated once as a scalar subquery.
    """
    orders = _orders(spark, root, lines)
    anchor = orders.select(F.max("order_datetime")).scalar()
    start = anchor - F.expr(f"INTERVAL {int(days)} DAYS")
    if lines is not None and "order_month" in lines.columns:
        # On the month-partitioned fact the bound also prunes month folders.
        pruned = lines.filter(F.col("order_month") >= F.trunc(F.to_date(start), "month"))
        orders = fact_to_order_grain(pruned)
    recent = orders.filter(F.col("order_datetime") >= start)
    out = _orders_units_revenue(valid_lines(recent), ["channel"])
    return out.select("channel", "net_revenue", "orders").orderBy("channel")


def daily_channel_revenue(spark: SparkSession, root: str,
                          lines: DataFrame | None = None) -> DataFrame:
    """Valid revenue, units and line count per (day, channel), from the order lines."""
    orders = valid_lines(_orders(spark, root, lines)).withColumn("day", to_day("order_datetime"))
    out = orders.groupBy("day", "channel").agg(
        F.sum("line_total").cast("decimal(38,6)").alias("net_revenue"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"))
    return out.orderBy("day", "channel")


def monthly_units(spark: SparkSession, root: str,
                  lines: DataFrame | None = None) -> DataFrame:
    """Valid revenue, units and line count per month, from the order lines."""
    orders = valid_lines(_orders(spark, root, lines))
    orders = orders.withColumn("month", month_start("order_datetime"))
    out = orders.groupBy("month").agg(
        F.sum("line_total").cast("decimal(38,6)").alias("net_revenue"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"))
    return out.orderBy("month")


# --------------------------------------------------------------------------- cart queries

def carts_with_value(spark: SparkSession, root: str,
                     cart_fact: DataFrame | None = None) -> DataFrame:
    """One row per current cart that has at least one current line, with its value.

    From the landed tables the lines are summed per cart before meeting the
    cart; from a stored cart-line fact they are grouped by cart.
    """
    if cart_fact is None:
        return cart_totals(spark, root, ["channel", "cart_status", "created_at",
                                         "converted_order_id"])
    lines = cart_fact.withColumnRenamed("cart_created_at", "created_at")
    keys = ["cart_id", "channel", "cart_status", "created_at", "converted_order_id"]
    return lines.groupBy(*keys).agg(F.sum(line_value()).alias("cart_value"),
                                    F.sum("qty").alias("items"))


def cart_funnel_by_channel(spark: SparkSession, root: str,
                           cart_fact: DataFrame | None = None) -> DataFrame:
    """Carts per channel by outcome, with the value left in abandoned carts."""
    carts = carts_with_value(spark, root, cart_fact)
    st = F.col("cart_status")
    out = carts.groupBy("channel").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(st == "ABANDONED").alias("abandoned"),
        F.count_if(st == "CONVERTED").alias("converted"),
        F.count_if(st == "EXPIRED").alias("expired"),
        F.coalesce(F.sum(F.when(st == "ABANDONED", F.col("cart_value"))), F.lit(0))
        .cast("decimal(38,2)").alias("abandoned_value"))
    return out.orderBy("channel")


def abandoned_value_by_month(spark: SparkSession, root: str,
                             cart_fact: DataFrame | None = None) -> DataFrame:
    """Carts created per month (all statuses) and the value of the abandoned ones."""
    carts = carts_with_value(spark, root, cart_fact).withColumn("month", month_start("created_at"))
    st = F.col("cart_status")
    out = carts.groupBy("month").agg(
        F.count(F.lit(1)).alias("carts"),
        F.coalesce(F.sum(F.when(st == "ABANDONED", F.col("cart_value"))), F.lit(0))
        .cast("decimal(38,2)").alias("abandoned_value"))
    return out.orderBy("month")


def cart_lines_by_status(spark: SparkSession, root: str,
                         cart_fact: DataFrame | None = None) -> DataFrame:
    """Cart lines, units and line value per current cart status."""
    if cart_fact is None:
        per_cart = cart_totals(spark, root, ["cart_status"])
        out = per_cart.groupBy("cart_status").agg(
            F.sum("lines").cast("bigint").alias("cart_lines"),
            F.sum("items").cast("bigint").alias("units"),
            F.sum("cart_value").cast("decimal(35,2)").alias("value"))
    else:
        out = cart_fact.groupBy("cart_status").agg(
            F.count(F.lit(1)).alias("cart_lines"),
            F.sum("qty").cast("bigint").alias("units"),
            F.sum(line_value()).cast("decimal(35,2)").alias("value"))
    return out.orderBy("cart_status")


# --------------------------------------------------------------------------- payments

def payment_status_by_method(spark: SparkSession, root: str,
                             payments: DataFrame | None = None) -> DataFrame:
    """Payment attempts per method by status, with the total amount of all attempts."""
    pays = payments if payments is not None else current(
        spark, root, "payments", ["payment_method", "payment_status", "amount"])
    st = F.col("payment_status")
    out = pays.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(st == "SUCCESS").alias("success"),
        F.count_if(st == "FAILED").alias("failed"),
        F.count_if(st == "PENDING").alias("pending"),
        F.count_if(st == "REFUNDED").alias("refunded"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"))
    return out.orderBy("payment_method")
