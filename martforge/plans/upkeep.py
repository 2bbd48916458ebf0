"""Keeping all stored silver and gold tables up to date after new batches.

New landed rows name the orders, carts, payments, customers and addresses they concern.  Only
these are computed again, and all their earlier versions tell which months and days they were
stored under.  Of those, only the ones whose rows differ are replaced, each table in one step.
What has to be looked at follows from the landed rows and the stored tables alone, so a run that
failed half-way is simply repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.relational import earliest_per_key, latest_per_key
from martforge.operators.tables import TableStore
from martforge.plans import gold, silver, warehouse
from martforge.plans.current import CURRENT_VERSION
from martforge.session import stored

SOURCES = ("customers", "customer_addresses", "shop_orders", "order_items", "payments", "carts", "cart_items",
           "products", "product_variants", "categories", "brands", "product_tax_profiles", "attributes",
           "attribute_values", "variant_attribute_values")

# Table -> layer, key, and the column it is stored by, if any.
TABLES = {
    "dim_customer_address": ("silver", ("address_id",), None),
    "dim_customer": ("silver", ("customer_id",), None),
    "dim_product": ("silver", ("variant_id",), None),
    "dim_variant_attribute": ("silver", ("variant_id", "attribute_id"), None),
    "fact_order_items": ("silver", ("order_item_id",), "order_month"),
    "fact_payments": ("silver", ("payment_id",), "paid_month"),
    "fact_cart_items": ("silver", ("cart_item_id",), "cart_month"),
    "daily_sales_summary": ("gold", ("date_key", "channel"), "order_date"),
    "product_performance": ("gold", ("date_key", "variant_id"), "order_date"),
    "customer_summary": ("gold", ("customer_id",), None),
    "cart_funnel": ("gold", ("date_key", "channel"), "cart_date"),
    "payment_summary": ("gold", ("date_key", "channel", "payment_method"), "order_date"),
}
MONTH_OF = {"fact_order_items": "order_datetime", "fact_payments": "paid_at", "fact_cart_items": "cart_created_at"}
REPORT = ("layer string, table_name string, rows_before bigint, rows_after bigint, added bigint, removed bigint, "
          "changed bigint")

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _folder(value: Column) -> Column:
    """The name that a partition's folder gives a date."""
    return F.coalesce(value.cast("string"), F.lit(_NO_VALUE))


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def _folders(values: DataFrame) -> list[str]:
    """Different folders of a column of months or days; the calendar bounds their number."""
    return [r[0] for r in values.select(_folder(F.col(values.columns[0]))).distinct().collect()]


def _current(rows: DataFrame, name: str) -> DataFrame:
    keys, which = CURRENT_VERSION[name]
    return (earliest_per_key if which == "earliest" else latest_per_key)(rows, list(keys))


def _model(name: str, rows: dict[str, DataFrame], loaded_at, as_of) -> DataFrame:
    """A silver table from landed rows, all versions included."""
    def of(*names: str) -> list[DataFrame]:
        return [_current(rows[n], n) if n in CURRENT_VERSION else rows[n] for n in names]

    if name == "dim_customer_address":
        return silver.dim_customer_address(*of("customer_addresses"), loaded_at)
    if name == "dim_customer":
        return silver.dim_customer(*of("customers", "customer_addresses"), loaded_at)
    if name == "dim_product":
        return silver.dim_product(*of("product_variants", "products", "categories", "brands", "product_tax_profiles"),
                                  as_of, loaded_at)
    if name == "dim_variant_attribute":
        return silver.dim_variant_attribute(*of("variant_attribute_values", "attributes", "attribute_values"), loaded_at)
    facts = {"fact_order_items": (silver.fact_order_items, ("order_items", "shop_orders")),
             "fact_payments": (silver.fact_payments, ("payments",)),
             "fact_cart_items": (silver.fact_cart_items, ("cart_items", "carts"))}
    build, sources = facts[name]
    return build(*of(*sources), loaded_at).withColumn(TABLES[name][2], _month(MONTH_OF[name]))


def _layout(name: str) -> dict:
    _, key, part = TABLES[name]
    return {"partition_by": [part], "range_by": [part, *key]} if part else {}


def build(store: TableStore, landed: dict[str, DataFrame], loaded_at, as_of) -> None:
    """Build every silver table, the calendar and every mart from landed rows."""
    for name, (layer, _, _) in TABLES.items():
        if layer == "silver":
            store.rebuild(layer, name, lambda n=name: _model(n, landed, loaded_at, as_of), **_layout(name))
    warehouse.build_calendar(store, loaded_at)
    lines, payments, carts = (store.read("silver", n) for n in warehouse.FACTS)
    marts = {"daily_sales_summary": lambda: gold.daily_sales_summary(lines, loaded_at),
             "product_performance": lambda: gold.product_performance(lines, store.read("silver", "dim_product"), loaded_at),
             "customer_summary": lambda: gold.customer_summary(store.read("silver", "dim_customer"), lines, loaded_at),
             "cart_funnel": lambda: gold.cart_funnel(carts, loaded_at),
             "payment_summary": lambda: gold.payment_summary(payments, lines, loaded_at)}
    for name, mart in marts.items():
        store.rebuild("gold", name, mart, **_layout(name))


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows (old, new) of each key whose values differ, load times aside; one side is null if it lacks the key."""
    values = [c for c in before.columns if c != "_loaded_at"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(k).alias(f"{name}_{k}") for k in key], F.struct(*values).alias(name))

    same = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in key]
    return side(before, "old").join(side(after, "new"), same, "full_outer").filter("not (old <=> new)").select("old", "new")


def _replace(store: TableStore, name: str, fresh: DataFrame, units: DataFrame | None = None,
             folders: list[str] | None = None) -> tuple:
    """Put ``fresh`` in place of the stored rows of ``units`` (one column of ids) and report the difference.

    Without units, it stands for everything in ``folders``, or for the whole table.  Partitions,
    or a table without them, are written again only if a row differs.
    """
    layer, key, part = TABLES[name]

    def within(rows: DataFrame, names: list[str] | None) -> DataFrame:
        return rows if names is None else rows.filter(_folder(F.col(part)).isin(names))

    with store.audited(layer, name) as counts:
        table = store.read(layer, name)
        before = table.count()
        fresh = stored(fresh, f"fresh-{name}")
        old = within(table, folders)
        if units is not None:
            old = old.join(units, units.columns, "left_semi")
        changes = stored(changed_rows(old, fresh, key), f"changes-{name}")
        is_new, is_gone = F.col("old").isNull(), F.col("new").isNull()
        added, removed, changed = changes.agg(
            F.count_if(is_new), F.count_if(is_gone), F.count_if(~is_new & ~is_gone)).first()
        counts.update(read=fresh.count(), written=0)
        if added or removed or changed:
            stale, replaces = None, None
            if part:
                stale = _folders(changes.filter("old is not null").select(f"old.{part}").union(
                    changes.filter("new is not null").select(f"new.{part}")))
                replaces = [f"{part}={folder}" for folder in stale]
            rows = within(fresh, stale)
            if units is not None:
                rows = within(table, stale).join(units, units.columns, "left_anti").unionByName(rows)
            counts["written"] = store.publish(layer, name, rows, replaces=replaces, **_layout(name))
    return layer, name, before, store.read(layer, name).count(), added, removed, changed


class _News:
    """What the rows landed later than ``after`` concern."""

    def __init__(self, landed: dict[str, DataFrame], after):
        self.landed, self.after = landed, F.lit(after).cast("timestamp_ntz")

    def ids(self, name: str, column: str | None = None) -> DataFrame:
        """Ids that new rows have, or what any version of these ids has in another column."""
        key = CURRENT_VERSION[name][0][0]
        new = self.landed[name].filter(F.col("_ingested_at") > self.after).select(key).distinct()
        return new if column is None else self.landed[name].join(new, key, "left_semi").select(column).distinct()

    def rows(self, name: str, units: DataFrame) -> DataFrame:
        """All versions of the rows that ever belonged to the units."""
        key, rows = CURRENT_VERSION[name][0][0], self.landed[name]
        near = rows.join(units, units.columns, "left_semi")
        return near if units.columns == [key] else rows.join(near.select(key).distinct(), key, "left_semi")


def refresh(store: TableStore, landed: dict[str, DataFrame], after, loaded_at, as_of) -> DataFrame:
    """Bring every stored table up to date with the rows landed later than ``after``; report what changed in each.

    ``landed`` holds all landed rows.  The catalog's tables are small, and some of their sources
    carry no load time, so these are computed whole and compared.  Silver comes before gold.
    """
    news = _News(landed, after)
    orders = stored(news.ids("shop_orders").union(news.ids("order_items", "order_id")).distinct(), "orders")
    carts = stored(news.ids("carts").union(news.ids("cart_items", "cart_id")).distinct(), "carts")
    customers = stored(news.ids("customers").union(news.ids("customer_addresses", "customer_id")).distinct(), "customers")
    headers, cart_rows = news.rows("shop_orders", orders), news.rows("carts", carts)

    report = []
    for name, units, sources, times in (
            ("dim_customer_address", news.ids("customer_addresses"), ("customer_addresses",), None),
            ("dim_customer", customers, ("customers", "customer_addresses"), None),
            ("fact_order_items", orders, ("order_items", "shop_orders"), headers.select(_month("order_datetime"))),
            ("fact_payments", news.ids("payments"), ("payments",),
             news.rows("payments", news.ids("payments")).select(_month("paid_at"))),
            ("fact_cart_items", carts, ("cart_items", "carts"), cart_rows.select(_month("created_at")))):
        fresh = _model(name, {s: news.rows(s, units) for s in sources}, loaded_at, as_of)
        report.append(_replace(store, name, fresh, units, None if times is None else _folders(times)))
    for name in ("dim_product", "dim_variant_attribute"):
        report.append(_replace(store, name, _model(name, landed, loaded_at, as_of)))

    days_before = store.read("gold", "dim_date").count()
    days = warehouse.build_calendar(store, loaded_at)
    report.append(("gold", "dim_date", days_before, days, days - days_before, 0, 0))

    def facts(name: str, time: str, days: list[str]) -> DataFrame:
        """A fact's rows of some days, read from their months only."""
        months = sorted({day if day == _NO_VALUE else day[:8] + "01" for day in days})
        rows = store.read("silver", name).filter(_folder(F.col(TABLES[name][2])).isin(months))
        return rows.filter(_folder(F.to_date(time)).isin(days))

    def lines(days: list[str]) -> DataFrame:
        return facts("fact_order_items", "order_datetime", days)

    order_days = _folders(headers.select(F.to_date("order_datetime")))
    report.append(_replace(store, "daily_sales_summary", gold.daily_sales_summary(lines(order_days), loaded_at),
                           folders=order_days))

    products, names = store.read("silver", "dim_product"), ("product_id", "product_name", "category_name", "brand_name")
    named = store.read("gold", "product_performance").select("order_date", "variant_id", F.struct(*names).alias("stored"))
    current = products.select("variant_id", F.struct(*names).alias("current"))
    renamed = named.join(current, "variant_id").filter("not (stored <=> current)").select("order_date")
    sale_days = sorted({*order_days, *_folders(renamed)})
    report.append(_replace(store, "product_performance", gold.product_performance(lines(sale_days), products, loaded_at),
                           folders=sale_days))

    buyers = stored(customers.union(headers.select("customer_id")).filter("customer_id is not null").distinct(), "buyers")
    report.append(_replace(store, "customer_summary", gold.customer_summary(
        store.read("silver", "dim_customer").join(buyers, "customer_id", "left_semi"),
        store.read("silver", "fact_order_items").join(buyers, "customer_id", "left_semi"), loaded_at), buyers))

    cart_days = _folders(cart_rows.select(F.to_date("created_at")))
    report.append(_replace(store, "cart_funnel", gold.cart_funnel(
        facts("fact_cart_items", "cart_created_at", cart_days), loaded_at), folders=cart_days))

    paid = news.rows("shop_orders", news.ids("payments", "order_id"))
    paid_days = sorted({*order_days, *_folders(paid.select(F.to_date("order_datetime")))})
    report.append(_replace(store, "payment_summary", gold.payment_summary(
        store.read("silver", "fact_payments"), lines(paid_days), loaded_at), folders=paid_days))
    return store.spark.createDataFrame(report, REPORT)
