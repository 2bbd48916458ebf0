"""The whole warehouse run: bronze loads, silver models, calendar, marts and checks.

Phases run in order and each table is published atomically under an audit
record; an exception stops the run, so a failed phase blocks every later one
while the failed table keeps its previous contents.  Silver tables are built
from the landed tables, marts from the silver tables as published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import checks
from martforge.operators.tables import TableStore
from martforge.plans import bronze, gold, silver

SILVER_TABLES = ("dim_customer_address", "dim_customer", "dim_product", "fact_order_items",
                 "fact_payments", "fact_cart_items")
ALL_SILVER_TABLES = (*SILVER_TABLES, "dim_variant_attribute")
FACTS = ("fact_order_items", "fact_payments", "fact_cart_items")
GOLD_TABLES = ("dim_date", "daily_sales_summary", "product_performance", "customer_summary",
               "cart_funnel", "payment_summary")

# Month partition column of each silver fact stored by month.
MONTH_PARTITION = {"fact_order_items": ("order_month", "order_datetime"),
                   "fact_cart_items": ("cart_month", "cart_created_at")}

FACT_KEY = {"fact_order_items": "order_item_id", "fact_cart_items": "cart_item_id"}


def silver_builders(spark: SparkSession, root: str, loaded_at, as_of):
    return {
        "dim_customer_address": lambda: silver.silver_dim_customer_address(spark, root, loaded_at),
        "dim_customer": lambda: silver.silver_dim_customer(spark, root, loaded_at),
        "dim_product": lambda: silver.silver_dim_product(spark, root, as_of, loaded_at),
        "dim_variant_attribute": lambda: silver.silver_dim_variant_attribute(spark, root, loaded_at),
        "fact_order_items": lambda: silver.silver_fact_order_items(spark, root, loaded_at),
        "fact_payments": lambda: silver.silver_fact_payments(spark, root, loaded_at),
        "fact_cart_items": lambda: silver.silver_fact_cart_items(spark, root, loaded_at),
    }


def read_silver(store: TableStore, name: str) -> DataFrame:
    df = store.read("silver", name)
    part = MONTH_PARTITION.get(name)
    return df.drop(part[0]) if part else df


def build_silver(spark: SparkSession, store: TableStore, root: str, loaded_at, as_of,
                 names: Sequence[str] = SILVER_TABLES) -> dict:
    """Build the named silver tables, line facts by month; returns their row counts."""
    rows = {}
    builders = silver_builders(spark, root, loaded_at, as_of)
    for name in names:
        build = builders[name]
        part = MONTH_PARTITION.get(name)
        if part:
            col, ts = part

            def with_month(b=build, c=col, t=ts):
                return b().withColumn(c, F.trunc(F.to_date(t), "month"))

            rows[name] = store.rebuild("silver", name, with_month, partition_by=[col],
                                       balance_by=[col], sort_within=[col, ts])
        else:
            rows[name] = store.rebuild("silver", name, build)
    return rows


def build_calendar(store: TableStore, loaded_at) -> int:
    """The calendar of the years that the stored facts span; returns its number of days."""
    extend_calendar(store, gold.dim_date(read_silver(store, "fact_order_items"),
                                         read_silver(store, "fact_cart_items"),
                                         read_silver(store, "fact_payments"), None, loaded_at))
    return store.read("gold", "dim_date").count()


def extend_calendar(store: TableStore, days: DataFrame) -> None:
    """Add the days that the stored calendar lacks; existing days are never rewritten."""
    existing = store.read("gold", "dim_date")
    if existing is None:
        store.rebuild("gold", "dim_date", lambda: days)
    else:
        with store.audited("gold", "dim_date") as counts:
            missing = days.join(existing.select("date_key"), "date_key", "left_anti")
            n = store.publish("gold", "dim_date", missing, append=True)
            counts.update(read=n, written=n)


def build_marts(store: TableStore, loaded_at) -> dict:
    fact = read_silver(store, "fact_order_items")
    carts = read_silver(store, "fact_cart_items")
    pays = read_silver(store, "fact_payments")
    builders = {
        "daily_sales_summary": lambda: gold.daily_sales_summary(fact, loaded_at),
        "product_performance": lambda: gold.product_performance(
            fact, read_silver(store, "dim_product"), loaded_at),
        "customer_summary": lambda: gold.customer_summary(
            read_silver(store, "dim_customer"), fact, loaded_at),
        "cart_funnel": lambda: gold.cart_funnel(carts, loaded_at),
        "payment_summary": lambda: gold.payment_summary(pays, fact, loaded_at),
    }
    return {name: store.rebuild("gold", name, b) for name, b in builders.items()}


def run_checks(spark: SparkSession, store: TableStore, root: str, strict: bool = True) -> DataFrame:
    """Reconcile marts with silver; strict mode raises on a mismatch."""
    g = {n: store.read("gold", n) for n in GOLD_TABLES}
    return checks.reconcile_marts(
        read_silver(store, "fact_order_items"), read_silver(store, "dim_customer"),
        read_silver(store, "fact_cart_items"), read_silver(store, "fact_payments"),
        g["daily_sales_summary"], g["product_performance"], g["customer_summary"],
        g["cart_funnel"], g["payment_summary"], strict)


def build(spark: SparkSession, store: TableStore, root: str, loaded_at, as_of,
          with_bronze: bool = True, bronze_runs: int = 1, strict: bool = True) -> DataFrame:
    """Run every phase and return (layer, table_name, rows) of each built table."""
    out = []
    if with_bronze:
        for name, spec in bronze.SPECS.items():
            bronze.load_in_runs(spark, store, root, name, bronze_runs, loaded_at)
            out.append(("bronze", spec.target, bronze.read_table(store, spec).count()))
    for name, n in build_silver(spark, store, root, loaded_at, as_of, ALL_SILVER_TABLES).items():
        out.append(("silver", name, n))
    out.append(("gold", "dim_date", build_calendar(store, loaded_at)))
    for name, n in build_marts(store, loaded_at).items():
        out.append(("gold", name, n))
    with store.audited("gold", "reconciliation", only_failures=True):
        run_checks(spark, store, root, strict)
    schema = "layer string, table_name string, rows bigint"
    return spark.createDataFrame(out, schema)

