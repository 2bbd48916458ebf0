"""Reports at the grain of orders: what is still to be paid, and which products sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.exprs import EXCLUDED_ORDER_STATUSES, is_valid_order
from martforge.plans.current import current, order_totals
from martforge.session import stored

MONEY = "decimal(22,2)"


def order_balances(spark: SparkSession, root: str) -> DataFrame:
    """What each order costs against what was paid for it; a negative balance is owed to the customer.

    Cancelled and returned orders cost nothing.  A refunded payment does not count as received.
    Payments of unknown orders are listed without a status.  Payments are summed for each order
    before the join, so several of them never repeat the order's cost.
    """
    payments = current(spark, root, "payments", ["order_id", "payment_status", "amount"])
    paid = payments.groupBy("order_id").agg(*[
        F.sum(F.when(F.col("payment_status") == status, F.col("amount"))).alias(name)
        for name, status in (("received", "SUCCESS"), ("refunded", "REFUNDED"), ("pending", "PENDING"))])
    headers = current(spark, root, "shop_orders", ["order_status", "grand_total"])
    cost = F.when(F.col("order_status").isin(*EXCLUDED_ORDER_STATUSES), 0).otherwise(F.col("grand_total"))
    both = headers.withColumn("due", cost).join(paid, "order_id", "full_outer")
    sums = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("due", "received", "refunded", "pending")]
    return both.select("order_id", "order_status", *sums).withColumn(
        "balance", (F.col("due") - F.col("received")).cast(MONEY))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share valid orders, and how much more often than by chance (``lift``).

    A lift of 1 is what independent purchases would give.  Each order's different products are
    stored once; pairs are formed within an order only and summed before they are shuffled, so a
    best-seller's pairs arrive as counts.
    """
    lines = order_totals(spark, root, ["product_id"], sums=(), header_columns=["order_status"])
    baskets = stored(lines.filter(is_valid_order()).select("order_id", "product_id"), "baskets")
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (baskets.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together") * F.lit(float(orders)) / by_chance).alias("lift"))
