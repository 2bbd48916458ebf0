"""The current state of each landed table, and the order-line and cart-line joins.

Landed tables hold every version of a key that was ever extracted.  Tables
loaded insert-only (by an id cursor) keep the first landed version; tables
loaded by upsert keep the latest.  These rules define "current" everywhere in
the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martforge.operators.relational import earliest_per_key, latest_per_key
from martforge.sources.landed import scan_table

# table -> (key columns, which landed version is current)
CURRENT_VERSION = {
    "order_items": (("order_item_id",), "earliest"),
    "customers": (("customer_id",), "earliest"),
    "customer_addresses": (("address_id",), "earliest"),
    "products": (("product_id",), "earliest"),
    "product_variants": (("variant_id",), "earliest"),
    "shop_orders": (("order_id",), "latest"),
    "payments": (("payment_id",), "latest"),
    "carts": (("cart_id",), "latest"),
    "cart_items": (("cart_item_id",), "latest"),
}

HEADER_COLUMNS = ("order_number", "order_datetime", "order_status", "channel", "customer_id")

CART_COLUMNS = ("customer_id", "cart_status", "channel", "created_at", "updated_at",
                "abandoned_at", "converted_order_id")


def current(spark: SparkSession, root: str, name: str,
            columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key of a landed table, at its current version.

    ``columns`` limits the output (keys are always kept); Catalyst prunes the
    Parquet scan to them plus the ordering columns.  Columns of fixed width are picked by
    a hash aggregate, which sorts nothing; rows of one key and load time are copies.
    """
    keys, which = CURRENT_VERSION[name]
    df = scan_table(spark, root, name)
    if columns is not None:
        picked = [c for c in dict.fromkeys(columns) if c not in keys]
        if picked and not any(df.schema[c].dataType == StringType() for c in picked):
            return _pick_by_load_time(df, keys, picked, which)
    pick = earliest_per_key if which == "earliest" else latest_per_key
    out = pick(df, list(keys))
    if columns is None:
        return out
    wanted = list(dict.fromkeys([*keys, *columns]))
    return out.select(*wanted)


def _pick_by_load_time(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                       which: str) -> DataFrame:
    """Each key's values at its earliest or latest load time; an unknown load time comes last."""
    pick, unknown = (F.min_by, "9999-12-31") if which == "earliest" else (F.max_by, "0001-01-01")
    at = F.coalesce("_ingested_at", F.lit(unknown).cast("timestamp_ntz"))
    return df.groupBy(*keys).agg(*[pick(c, at).alias(c) for c in columns])


LINE_SUMS = ("qty", "line_total")
ALL_LINE_SUMS = ("qty", "line_total", "line_taxable", "discount_line", "gst_line_total")


def order_totals(spark: SparkSession, root: str, line_keys: Sequence[str] = (),
                 sums: Sequence[str] = LINE_SUMS,
                 header_columns: Sequence[str] = HEADER_COLUMNS) -> DataFrame:
    """Current order lines summed per (order, ``line_keys``), joined to the order's current header.

    The sums (and a ``lines`` count) are taken before the join with map-side
    partial aggregation, so an order with a huge number of lines collapses to
    one row per map task before any shuffle, and the join on ``order_id``
    moves one row per order instead of one per line.  Orders without a header
    drop, exactly as their lines would.
    """
    items = current(spark, root, "order_items", ["order_id", *line_keys, *sums])
    per = items.groupBy("order_id", *line_keys).agg(
        *[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("lines"))
    headers = current(spark, root, "shop_orders", list(header_columns))
    return per.join(headers, "order_id", "inner")


def fact_to_order_grain(fact: DataFrame, line_keys: Sequence[str] = (),
                        sums: Sequence[str] = LINE_SUMS,
                        header_columns: Sequence[str] = HEADER_COLUMNS) -> DataFrame:
    """The same order grain from a stored line fact (header columns repeat on every line)."""
    present = [c for c in header_columns if c in fact.columns]
    return fact.groupBy("order_id", *present, *line_keys).agg(
        *[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("lines"))


def cart_totals(spark: SparkSession, root: str,
                cart_columns: Sequence[str] = CART_COLUMNS) -> DataFrame:
    """Current cart lines summed per cart (items, value, line count), joined to the current cart.

    Summed with map-side partial aggregation before the join, so the join
    moves one row per cart and a cart with very many lines never travels as
    one group.  Lines of unknown carts drop; carts without lines do not appear.
    """
    from martforge.functions.exprs import line_value
    lines = current(spark, root, "cart_items", ["cart_id", "qty", "unit_price", "discount_amount"])
    per = lines.groupBy("cart_id").agg(F.sum("qty").alias("items"),
                                       F.sum(line_value()).alias("cart_value"),
                                       F.count(F.lit(1)).alias("lines"))
    carts = current(spark, root, "carts", list(cart_columns))
    return per.join(carts, "cart_id", "inner")
