"""Job entry points: each takes ``(spark, root)`` and returns the job's result DataFrame.

``root`` is the folder of landed tables.  Jobs that stamp load times use the
run's logical time, ``LOGICAL_RUN_TIME`` - as a scheduler's logical date would -
so that a rerun on unchanged input reproduces its tables exactly.  Functions
in ``martforge.plans`` take the time as a parameter for callers that want the
wall clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from martforge.operators.tables import TableStore
from martforge.plans import gold, metrics, silver, warehouse
from martforge.session import new_work_dir
from martforge.sources.landed import scan_table

LOGICAL_RUN_TIME = dt.datetime(2026, 3, 1, 0, 0, 0)
AS_OF = dt.date(2026, 3, 1)
T = LOGICAL_RUN_TIME
RUN_ID = "run-" + LOGICAL_RUN_TIME.strftime("%Y%m%dT%H%M%S")


def _new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label), RUN_ID)


# --------------------------------------------------------------------------- silver
# Each job replaces its table in ``store`` (a new one by default), keeps an audit record and
# returns what is stored; a failed build leaves the old table.

def _silver(spark: SparkSession, root: str, name: str, store: TableStore | None) -> DataFrame:
    store = store or _new_store(spark, "silver")
    warehouse.build_silver(spark, store, root, T, AS_OF, [name])
    return warehouse.read_silver(store, name)


def silver_dim_customer_address(spark: SparkSession, root: str,
                                store: TableStore | None = None) -> DataFrame:
    """Customer address dimension: one row per address."""
    return _silver(spark, root, "dim_customer_address", store)


def silver_dim_customer(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Customer dimension with full name and default address."""
    return _silver(spark, root, "dim_customer", store)


def silver_dim_product(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Product dimension at variant grain, tax profile as of ``AS_OF``."""
    return _silver(spark, root, "dim_product", store)


def silver_dim_variant_attribute(spark: SparkSession, root: str,
                                 store: TableStore | None = None) -> DataFrame:
    """Variant attribute dimension: one row per variant and attribute."""
    return _silver(spark, root, "dim_variant_attribute", store)


def silver_fact_order_items(spark: SparkSession, root: str,
                            store: TableStore | None = None) -> DataFrame:
    """Order line fact, stored by month."""
    return _silver(spark, root, "fact_order_items", store)


def silver_fact_payments(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Payment fact."""
    return _silver(spark, root, "fact_payments", store)


def silver_fact_cart_items(spark: SparkSession, root: str,
                           store: TableStore | None = None) -> DataFrame:
    """Cart line fact, stored by month."""
    return _silver(spark, root, "fact_cart_items", store)


# --------------------------------------------------------------------------- gold
# Stored, audited and returned like the silver tables.

def _mart(spark: SparkSession, root: str, name: str, build: Callable[..., DataFrame],
          store: TableStore | None, by_date: bool = True) -> DataFrame:
    """Build a mart, after the calendar where it has dates, so that each of them is in the calendar."""
    store = store or _new_store(spark, "gold")
    if by_date:
        with store.audited("gold", name, only_failures=True):
            gold_dim_date(spark, root, store)
    store.rebuild("gold", name, lambda: build(spark, root, T))
    return store.read("gold", name)


def gold_dim_date(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Calendar of every whole year spanned by the facts; days already stored stay as they are."""
    store = store or _new_store(spark, "gold")
    warehouse.extend_calendar(store, gold.gold_dim_date(spark, root, None, T))
    return store.read("gold", "dim_date")


def gold_daily_sales_summary(spark: SparkSession, root: str,
                             store: TableStore | None = None) -> DataFrame:
    """Daily sales mart per order date and channel."""
    return _mart(spark, root, "daily_sales_summary", gold.gold_daily_sales_summary, store)


def gold_product_performance(spark: SparkSession, root: str,
                             store: TableStore | None = None) -> DataFrame:
    """Daily product mart per order date and variant."""
    return _mart(spark, root, "product_performance", gold.gold_product_performance, store)


def gold_customer_summary(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Customer mart."""
    return _mart(spark, root, "customer_summary", gold.gold_customer_summary, store, by_date=False)


def gold_cart_funnel(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Cart funnel mart per cart creation date and channel."""
    return _mart(spark, root, "cart_funnel", gold.gold_cart_funnel, store)


def gold_payment_summary(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Payment mart per order date, channel and payment method."""
    return _mart(spark, root, "payment_summary", gold.gold_payment_summary, store)


# --------------------------------------------------------------------------- reports

def average_order_value_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Valid net revenue over valid orders per channel, from the daily sales mart."""
    return metrics.average_order_value_by_channel(gold_daily_sales_summary(spark, root))


def average_order_value_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's average valid order value, from the customer mart."""
    return metrics.average_order_value_by_customer(gold_customer_summary(spark, root))


def revenue_by_calendar_month(spark: SparkSession, root: str) -> DataFrame:
    """Valid net revenue per calendar month label, rounded to whole units."""
    return metrics.revenue_by_calendar_month(gold_daily_sales_summary(spark, root),
                                             gold_dim_date(spark, root))


def cart_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Conversion, abandonment and expiry percentages per channel."""
    return metrics.cart_conversion_rates(gold_cart_funnel(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the most valid revenue."""
    return metrics.top_categories(gold_product_performance(spark, root))


def top_brands(spark: SparkSession, root: str) -> DataFrame:
    """The five brand names with the most valid revenue."""
    return metrics.top_brands(gold_product_performance(spark, root))


def payment_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Success and failure shares of payments per method."""
    return metrics.payment_success_rates(gold_payment_summary(spark, root))


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Days since each customer's last valid order, as of ``AS_OF``."""
    return metrics.customer_recency(gold_customer_summary(spark, root), AS_OF)


def never_bought_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who never ordered, and those whose orders were all cancelled or returned."""
    return metrics.never_bought_customers(gold_customer_summary(spark, root))


def unlinked_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Converted carts without an order id, per channel."""
    return metrics.unlinked_conversions(gold_cart_funnel(spark, root))


def sales_by_attribute(spark: SparkSession, root: str, attribute: str = "Size") -> DataFrame:
    """Units and valid revenue by the values of one variant attribute."""
    return metrics.sales_by_attribute(gold_product_performance(spark, root),
                                      silver_dim_variant_attribute(spark, root), attribute)


# --------------------------------------------------------------------------- customers and history

def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    """The person that each customer record belongs to."""
    from martforge.plans import customers
    return customers.resolve_customers(scan_table(spark, root, "customers"))


def status_history(spark: SparkSession, root: str, runs: int = 2, store: TableStore | None = None) -> DataFrame:
    """Periods of every order and payment status, stored in ``runs`` successive loads."""
    from martforge.plans import bronze, history
    store = store or _new_store(spark, "history")
    for table, (entity, key, status) in history.ENTITIES.items():
        rows = scan_table(spark, root, table)
        for start, end in bronze.landing_windows(rows, runs):
            history.extend_history(store, history.observed(bronze.landed_in(rows, start, end), entity, key, status))
    return history.status_periods(store.read("silver", history.TABLE, history.SCHEMA))


def refresh_daily_sales_summary(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2025, 12, 1),
                                runs: int = 1, store: TableStore | None = None) -> DataFrame:
    """Build the daily sales mart from what landed before ``since``, refresh it with the rest, and list the changes."""
    from martforge.plans import bronze, refresh
    store = store or _new_store(spark, "refresh")
    items, orders = (scan_table(spark, root, name) for name in ("order_items", "shop_orders"))
    before_since = since - dt.timedelta(microseconds=1)
    refresh.build_daily_sales(store, bronze.landed_in(items, None, before_since),
                              bronze.landed_in(orders, None, before_since), T)
    before = store.read("gold", refresh.TABLE)
    for start, end in bronze.landing_windows(orders, runs, before_since):
        refresh.refresh_daily_sales(store, bronze.landed_in(items, None, end), bronze.landed_in(orders, None, end),
                                    start, T)
    return refresh.mart_changes(before, store.read("gold", refresh.TABLE))


def refresh_warehouse(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2025, 12, 1),
                      store: TableStore | None = None) -> DataFrame:
    """Build silver and gold from what landed before ``since``, bring them up to date, and report each table's changes."""
    from martforge.plans import bronze, upkeep
    store = store or _new_store(spark, "upkeep")
    landed = {name: scan_table(spark, root, name) for name in upkeep.SOURCES}
    before_since = since - dt.timedelta(microseconds=1)
    upkeep.build(store, {name: bronze.landed_in(rows, None, before_since) if "_ingested_at" in rows.columns else rows
                         for name, rows in landed.items()}, T, AS_OF)
    return upkeep.refresh(store, landed, before_since, T, AS_OF)


# --------------------------------------------------------------------------- bronze loads

def _bronze(spark: SparkSession, root: str, names, runs: int = 2):
    from martforge.plans import bronze
    store = TableStore(spark, new_work_dir(spark, "bronze"), RUN_ID)
    for name in names:
        bronze.load_in_runs(spark, store, root, name, runs, LOGICAL_RUN_TIME)
    return store


def _bronze_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    from martforge.plans import bronze
    store = _bronze(spark, root, [name])
    return bronze.read_table(store, bronze.SPECS[name])


def bronze_upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order headers merged batch by batch; the latest state of every order."""
    return _bronze_table(spark, root, "shop_orders")


def bronze_upsert_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments merged batch by batch; the latest state of every payment."""
    return _bronze_table(spark, root, "payments")


def bronze_insert_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines loaded insert-only past an id cursor."""
    return _bronze_table(spark, root, "order_items")


def bronze_insert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers loaded insert-only past an id cursor."""
    return _bronze_table(spark, root, "customers")


def bronze_insert_customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Customer addresses loaded insert-only past an id cursor."""
    return _bronze_table(spark, root, "customer_addresses")


def bronze_insert_products(spark: SparkSession, root: str) -> DataFrame:
    """Products loaded insert-only past an id cursor."""
    return _bronze_table(spark, root, "products")


def bronze_insert_product_variants(spark: SparkSession, root: str) -> DataFrame:
    """Product variants loaded insert-only past an id cursor."""
    return _bronze_table(spark, root, "product_variants")


def bronze_upsert_carts(spark: SparkSession, root: str) -> DataFrame:
    """Carts upserted past an (updated_at, cart_id) cursor."""
    return _bronze_table(spark, root, "carts")


def bronze_upsert_cart_items(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines upserted past an (updated_at, cart_item_id) cursor."""
    return _bronze_table(spark, root, "cart_items")


def bronze_upsert_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse stock upserted past an updated_at cursor; the latest state of every warehouse and variant."""
    return _bronze_table(spark, root, "inventory")


def bronze_reload_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category lookup replaced by the current snapshot."""
    return _bronze_table(spark, root, "categories")


def bronze_reload_brands(spark: SparkSession, root: str) -> DataFrame:
    """Brand lookup replaced by the current snapshot."""
    return _bronze_table(spark, root, "brands")


def bronze_reload_tax_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Product tax profiles replaced by the current snapshot."""
    return _bronze_table(spark, root, "product_tax_profiles")


def load_cursors(spark: SparkSession, root: str) -> DataFrame:
    """The stored cursor of every incrementally loaded table after loading all batches."""
    from martforge.plans import bronze
    store = _bronze(spark, root, bronze.INCREMENTAL)
    return bronze.read_cursors(store).select("table_name", "layer", "watermark_type", "last_id",
                                             "last_timestamp", "last_run_at")


# --------------------------------------------------------------------------- maintained rollup

def _line_blocks(spark: SparkSession, root: str):
    """The order-line fact split in two insertion blocks by the lines' landing time."""
    from martforge.plans.current import current
    from martforge.streaming import rollup
    items = current(spark, root, "order_items")
    orders = current(spark, root, "shop_orders")
    cut = rollup.midpoint(items, "_ingested_at")
    early = items.filter(items["_ingested_at"] <= cut)
    late = items.filter(~(items["_ingested_at"] <= cut))
    return (silver.fact_order_items(early, orders, T), silver.fact_order_items(late, orders, T))


def _appended_rollup(spark: SparkSession, root: str):
    from martforge.streaming import rollup
    store = TableStore(spark, new_work_dir(spark, "rollup"), RUN_ID)
    first, second = _line_blocks(spark, root)
    rollup.backfill(store, first)
    rollup.append(store, second)
    return store


def daily_channel_rollup_append(spark: SparkSession, root: str) -> DataFrame:
    """Rollup kept by one backfill and one appended block, merged on read."""
    from martforge.streaming import rollup
    return rollup.merge(rollup.read(_appended_rollup(spark, root)))


def daily_channel_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily channel revenue report answered from the maintained rollup."""
    from martforge.streaming import rollup
    return rollup.daily_channel_from_rollup(rollup.read(_appended_rollup(spark, root)))


def monthly_units_from_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The monthly units report answered from the maintained rollup."""
    from martforge.streaming import rollup
    return rollup.monthly_units_from_rollup(rollup.read(_appended_rollup(spark, root)))


def daily_channel_rollup_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rollup refreshed from the current lines over the later half of the order times."""
    from martforge.streaming import rollup
    store = _appended_rollup(spark, root)
    lines = silver.silver_fact_order_items(spark, root, T)
    start = rollup.midpoint(lines, "order_datetime")
    rollup.refresh(store, lines, start, None)
    return rollup.merge(rollup.read(store))


def daily_channel_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rollup maintained by Structured Streaming over the line fact's files.

    The fact arrives as two file drops; the stream runs after each and resumes
    from its checkpoint, so each line is counted exactly once.
    """
    from martforge.streaming import rollup
    work = new_work_dir(spark, "rollup-stream")
    fact_dir, out_dir, ckpt = f"{work}/fact", f"{work}/partials", f"{work}/checkpoint"
    first, second = _line_blocks(spark, root)
    first.write.parquet(fact_dir)
    schema = spark.read.parquet(fact_dir).schema
    rollup.stream(spark, fact_dir, out_dir, ckpt, schema)
    second.write.mode("append").parquet(fact_dir)
    rollup.stream(spark, fact_dir, out_dir, ckpt, schema)
    return rollup.merge(rollup.read_stream_output(spark, out_dir))


# --------------------------------------------------------------------------- checks

def _built_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every silver and gold table, built once and stored."""
    store = _new_store(spark, "built")
    warehouse.build_silver(spark, store, root, T, AS_OF)
    warehouse.build_calendar(store, T)
    warehouse.build_marts(store, T)
    return ({name: warehouse.read_silver(store, name) for name in warehouse.SILVER_TABLES}
            | {name: store.read("gold", name) for name in warehouse.GOLD_TABLES})


EXPORTED = (("dim_customer", None), ("dim_product", None),
            ("fact_order_items", "order_datetime"), ("fact_payments", "paid_at"),
            ("fact_cart_items", "cart_created_at"))


def _exported(spark: SparkSession, root: str):
    """Export the five silver tables to a fresh analytical store; return sources and sink."""
    from martforge.plans import storage
    sources = {
        "dim_customer": silver_dim_customer(spark, root),
        "dim_product": silver_dim_product(spark, root),
        "fact_order_items": silver_fact_order_items(spark, root),
        "fact_payments": silver_fact_payments(spark, root),
        "fact_cart_items": silver_fact_cart_items(spark, root),
    }
    sink = new_work_dir(spark, "export")
    report = storage.export_tables(spark, [(n, sources[n], t) for n, t in EXPORTED], sink)
    return sources, sink, report


def export_silver_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy five silver tables to an analytical store and verify the copies."""
    return _exported(spark, root)[2]


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each exported silver table against its copy."""
    from martforge.operators import checks
    from martforge.plans.storage import EXPORT_DROP
    sources, sink, _ = _exported(spark, root)
    pairs = [(n, sources[n].drop(*EXPORT_DROP), spark.read.parquet(f"{sink}/{n}"))
             for n, _t in EXPORTED]
    return checks.check_row_counts(pairs)


def check_max_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Latest fact times against their exported copies."""
    from martforge.operators import checks
    sources, sink, _ = _exported(spark, root)
    pairs = [(n, t, sources[n], spark.read.parquet(f"{sink}/{n}")) for n, t in EXPORTED if t]
    return checks.check_max_timestamp(pairs)


def result_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order-free digest of the daily channel revenue result."""
    from martforge.operators import checks
    from martforge.plans import analytics
    return checks.fingerprint(analytics.daily_channel_revenue(spark, root))


def compare_results(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily channel revenue against the same rows answered from the rollup."""
    from martforge.operators import checks
    from martforge.plans import analytics
    return checks.compare_results(analytics.daily_channel_revenue(spark, root),
                                  daily_channel_from_rollup(spark, root))


def check_rollup_total(spark: SparkSession, root: str) -> DataFrame:
    """The maintained rollup's total revenue against the valid lines."""
    from martforge.operators import checks
    from martforge.streaming import rollup
    store = _appended_rollup(spark, root)
    return checks.check_rollup_total(rollup.read(store), silver_fact_order_items(spark, root))


def reconcile_marts(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cart and payment totals of the marts against the silver facts."""
    from martforge.operators import checks
    m = _built_tables(spark, root)
    return checks.reconcile_marts(m["fact_order_items"], m["dim_customer"], m["fact_cart_items"],
                                  m["fact_payments"], m["daily_sales_summary"],
                                  m["product_performance"], m["customer_summary"],
                                  m["cart_funnel"], m["payment_summary"])


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Mart dates missing from the calendar; payments whose order has no lines."""
    from martforge.operators import checks
    m = _built_tables(spark, root)
    orphan_pays = m["fact_payments"].join(m["fact_order_items"].select("order_id"), "order_id",
                                          "left_anti")
    children = [(f"{n}.date_key", m[n], "date_key") for n in
                ("daily_sales_summary", "product_performance", "cart_funnel", "payment_summary")]
    return checks.check_references(children, m["dim_date"], "date_key",
                                   [("payments.order_id", orphan_pays)])


def check_payment_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Payment mart status totals add up; orders with several payments; unknown statuses."""
    from martforge.operators import checks
    return checks.check_payment_invariants(gold_payment_summary(spark, root),
                                           silver_fact_payments(spark, root))


# Key, unique and required columns of each table; a mart requires all its columns but some.
KEYS = {
    "dim_customer_address": ("address_id",), "dim_customer": ("customer_id",),
    "dim_product": ("variant_id",), "fact_order_items": ("order_item_id",),
    "fact_payments": ("payment_id",), "fact_cart_items": ("cart_item_id",),
    "dim_date": ("date_key",), "daily_sales_summary": ("date_key", "channel"),
    "product_performance": ("date_key", "variant_id"), "customer_summary": ("customer_id",),
    "cart_funnel": ("date_key", "channel"),
    "payment_summary": ("date_key", "channel", "payment_method"),
}
UNIQUE = {"dim_date": ("full_date",)}
REQUIRED = {
    "dim_customer_address": ("address_id", "customer_id", "_loaded_at"),
    "dim_customer": ("customer_id", "_loaded_at"),
    "dim_product": ("variant_id", "product_id", "_loaded_at"),
    "fact_order_items": ("order_item_id", "order_id", "_loaded_at"),
    "fact_payments": ("payment_id", "order_id", "_loaded_at"),
    "fact_cart_items": ("cart_item_id", "cart_id", "_loaded_at"),
}
OPTIONAL = {
    "product_performance": ("product_id", "product_name", "category_name", "brand_name"),
    "customer_summary": ("full_name", "first_order_date", "last_order_date"),
}


def check_constraints(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Primary-key, unique and not-null rules on the stored silver and gold tables."""
    from martforge.operators import checks
    tables = _built_tables(spark, root)
    rules = []
    for name, key in KEYS.items():
        required = REQUIRED.get(name) or [c for c in tables[name].columns
                                          if c not in OPTIONAL.get(name, ())]
        rules.append((name, tables[name], key, required, UNIQUE.get(name, ())))
    return checks.check_constraints(rules, strict)


# Declared lengths of the warehouse tables' text columns.
TEXT_LENGTHS = {
    "attributes": {"attribute_name": 64},
    "attribute_values": {"value_text": 64},
    "brands": {"brand_name": 64},
    "carts": {"channel": 20, "cart_status": 20},
    "categories": {"category_name": 64},
    "customer_addresses": {"address_type": 10, "line1": 255, "line2": 255, "pincode": 6},
    "customers": {"first_name": 64, "last_name": 64, "email": 255, "phone": 16, "pan": 10, "gstin": 15},
    "order_items": {"hsn_code": 8},
    "payments": {"payment_method": 20, "payment_status": 20, "gateway_ref": 64},
    "product_tax_profiles": {"hsn_code": 8},
    "product_variants": {"sku": 40},
    "products": {"product_name": 128},
    "shop_orders": {"order_number": 32, "channel": 20, "payment_method": 20, "order_status": 20},
}


def check_text_lengths(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Landed text longer than the warehouse tables declare."""
    from martforge.operators import checks
    return checks.check_text_lengths({name: scan_table(spark, root, name) for name in TEXT_LENGTHS}, TEXT_LENGTHS,
                                     strict)


def check_rerun_stable(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Build silver, calendar and marts twice into two stores; compare every table's exact rows."""
    from martforge.operators import checks
    # The builds share nothing, so each uses the cores that the other leaves idle.
    with ThreadPoolExecutor(2) as pool:
        builds = [pool.submit(inheritable_thread_target(spark)(_built_tables), spark, root) for _ in range(2)]
    # Order-free fingerprints are global aggregates: comparing two builds of a
    # fact needs no shuffle of its rows.
    prints = []
    for tables in [build.result() for build in builds]:
        for name, rows in tables.items():
            prints.append(checks.fingerprint(rows.drop("_loaded_at"), exact=True).select(
                F.lit(name).alias("table_name"), F.struct("rows", "digest").alias("print")))
    same = reduce(DataFrame.unionByName, prints).groupBy("table_name").agg(
        (F.min("print") == F.max("print")).alias("same"))
    return checks.enforce(same, strict, "same")


# --------------------------------------------------------------------------- layouts and edits

def store_facts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Both line facts stored one folder per month, sorted by (time, id) inside."""
    from martforge.plans import storage
    work = new_work_dir(spark, "by-month")
    storage.store_by_month(silver_fact_order_items(spark, root), f"{work}/fact_order_items",
                           "order_datetime", "order_item_id")
    storage.store_by_month(silver_fact_cart_items(spark, root), f"{work}/fact_cart_items",
                           "cart_created_at", "cart_item_id")
    return storage.month_counts(spark, f"{work}/fact_order_items", "fact_order_items") \
        .unionByName(storage.month_counts(spark, f"{work}/fact_cart_items", "fact_cart_items"))


def compact_clustered_facts(spark: SparkSession, root: str,
                            store: TableStore | None = None) -> DataFrame:
    """Stored facts rewritten clustered for scans: by channel, by status newest first, by method and id."""
    from martforge.plans import storage
    if store is None:
        store = _new_store(spark, "clustered")
        warehouse.build_silver(spark, store, root, T, AS_OF, warehouse.FACTS)
    layouts = [("fact_order_items", "channel", [F.col("order_datetime").desc()]),
               ("fact_cart_items", "cart_status", [F.col("cart_created_at").desc()]),
               ("fact_payments", "payment_method", ["payment_id"])]
    months = {name: month for name, (month, _) in warehouse.MONTH_PARTITION.items()}
    rows = [(name, storage.compact_clustered(store, "silver", name, segment, order, months.get(name)))
            for name, segment, order in layouts]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def _update_order_lines(spark: SparkSession, root: str, condition: Column, values: dict[str, Column],
                        store: TableStore | None) -> DataFrame:
    """Apply one update to the stored order line fact, which is built if the store lacks it."""
    from martforge.plans import storage
    name = "fact_order_items"
    store = store or _new_store(spark, "edit")
    if not store.exists("silver", name):
        warehouse.build_silver(spark, store, root, T, AS_OF, [name])
    storage.update_where(store, "silver", name, condition, values, *warehouse.MONTH_PARTITION[name],
                         warehouse.FACT_KEY[name])
    return warehouse.read_silver(store, name)


def correct_order_lines(spark: SparkSession, root: str, condition: Column | None = None,
                        values: dict[str, Column] | None = None, store: TableStore | None = None) -> DataFrame:
    """The order line fact after a correction; by default, misspelled statuses and channels are repaired."""
    if values is None:
        values = {c: F.upper(F.trim(c)) for c in ("order_status", "channel")}
    if condition is None:
        condition = reduce(or_, [F.col(c) != value for c, value in values.items()])
    return _update_order_lines(spark, root, condition, values, store).select(
        "order_item_id", "order_id", "order_datetime", "order_status", "channel", "customer_id", "variant_id",
        "qty", "line_total")


def mark_order_returned(spark: SparkSession, root: str, order_id: int | None = None,
                        store: TableStore | None = None) -> DataFrame:
    """The order line fact after marking an order RETURNED, by default the highest-numbered one."""
    store = store or _new_store(spark, "edit")
    if order_id is None:
        order_id = silver_fact_order_items(spark, root, store).agg(F.max("order_id")).first()[0]
    fact = _update_order_lines(spark, root, F.col("order_id") == F.lit(order_id),
                               {"order_status": F.lit("RETURNED")}, store)
    return fact.select("order_item_id", "order_id", "order_number", "order_datetime", "order_status", "channel",
                       "customer_id", "variant_id", "line_total")


def storage_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and bytes on disk of the silver facts and the five marts, as built by a run."""
    from martforge.plans import storage
    store = TableStore(spark, new_work_dir(spark, "storage"), RUN_ID)
    warehouse.build_silver(spark, store, root, T, AS_OF)
    warehouse.build_calendar(store, T)
    warehouse.build_marts(store, T)
    names = [("silver", n) for n in warehouse.FACTS] + \
        [("gold", n) for n in warehouse.GOLD_TABLES if n != "dim_date"]
    return storage.storage_report(spark, [(n, store.current_paths(layer, n)) for layer, n in names])


def paged_source_scan(spark: SparkSession, root: str) -> DataFrame:
    """Current order headers in key-ordered pages of 10,000."""
    from martforge.plans import storage
    from martforge.plans.current import current
    return storage.paged_scan(current(spark, root, "shop_orders", ["order_id"]), "order_id")


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze, silver, calendar, marts and checks into a fresh warehouse folder."""
    return _warehouse(spark, root)[1]


def _warehouse(spark: SparkSession, root: str):
    store = TableStore(spark, new_work_dir(spark, "warehouse"), RUN_ID)
    return store, warehouse.build(spark, store, root, T, AS_OF)


def run_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load runs of a whole warehouse run, by layer and final status."""
    store, _built = _warehouse(spark, root)
    return metrics.run_log_summary(store.audit_log())
