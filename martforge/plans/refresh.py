"""Keeping the stored daily sales mart up to date without building it anew.

New lines and new versions of order headers tell which orders changed; all versions of their
headers tell the order dates concerned, the old date of a moved order included.  Only these
dates are computed again, and only those whose rows differ are replaced, in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.relational import earliest_per_key, latest_per_key
from martforge.operators.tables import TableStore
from martforge.plans import gold, silver

TABLE = "daily_sales_summary"
KEY = ("date_key", "channel")
LAYOUT = {"partition_by": ["order_date"], "range_by": ["order_date", "channel"]}


def _day() -> Column:
    return F.to_date("order_datetime")


def _mart(items: DataFrame, orders: DataFrame, loaded_at) -> DataFrame:
    return gold.daily_sales_summary(silver.fact_order_items(items, orders), loaded_at)


def build_daily_sales(store: TableStore, items: DataFrame, orders: DataFrame, loaded_at=None) -> int:
    """Build the whole mart from landed order lines and headers, stored by order date."""
    return store.rebuild("gold", TABLE, lambda: _mart(
        earliest_per_key(items, ["order_item_id"]), latest_per_key(orders, ["order_id"]), loaded_at), **LAYOUT)


def _rows_of_days(items: DataFrame, orders: DataFrame, days: list, loaded_at) -> DataFrame:
    """The mart's rows for some order dates, from the orders that have or had one of them."""
    near = orders.filter(_day().isin(days)).select("order_id").distinct()
    headers = latest_per_key(orders.join(near, "order_id", "left_semi"), ["order_id"]).filter(_day().isin(days))
    # A line's first version counts, so every version of the lines concerned is needed.
    lines = items.join(near, "order_id", "left_semi").select("order_item_id").distinct()
    lines = earliest_per_key(items.join(lines, "order_item_id", "left_semi"), ["order_item_id"])
    return _mart(lines, headers, loaded_at)


def refresh_daily_sales(store: TableStore, items: DataFrame, orders: DataFrame, after, loaded_at=None) -> list:
    """Bring the stored mart up to date with the rows landed later than ``after``; return the dates rewritten.

    ``items`` and ``orders`` hold all landed rows.  Afterwards the mart equals a full build
    over them, but for the load times of dates that did not change.  A failure leaves it as it was.
    """
    with store.audited("gold", TABLE) as counts:
        new = F.col("_ingested_at") > F.lit(after).cast("timestamp_ntz")
        changed = items.filter(new).select("order_id").union(orders.filter(new).select("order_id")).distinct()
        days = [r[0] for r in orders.join(changed, "order_id", "left_semi").select(_day()).distinct().collect()
                if r[0] is not None]
        staging = f"{TABLE}-{store.run_id}"
        counts["read"] = store.publish("_staging", staging, _rows_of_days(items, orders, days, loaded_at))
        fresh = store.read("_staging", staging)
        stored = store.read("gold", TABLE).filter(F.col("order_date").isin(days))
        keys = mart_changes(stored, fresh).select(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
        rewritten = sorted(r[0] for r in keys.distinct().collect())
        counts["written"] = 0
        if rewritten:
            counts["written"] = store.publish("gold", TABLE, fresh.filter(F.col("order_date").isin(rewritten)),
                                              replaces=[f"order_date={day}" for day in rewritten], **LAYOUT)
        store.discard("_staging", staging)
    return rewritten


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The (date, channel) rows that were added, removed or changed, load times aside, with their main figures."""
    measures = [c for c in before.columns if c not in (*KEY, "order_date", "_loaded_at")]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(k).alias(f"{k}_{name}") for k in KEY], F.struct(*measures).alias(name))

    same = [F.col(f"{k}_old").eqNullSafe(F.col(f"{k}_new")) for k in KEY]
    both = side(before, "old").join(side(after, "new"), same, "full_outer").filter("not (old <=> new)")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        *[F.when(F.col("old").isNull(), F.col(f"{k}_new")).otherwise(F.col(f"{k}_old")).alias(k) for k in KEY],
        change.alias("change"), F.col("old.total_orders").alias("orders_before"),
        F.col("new.total_orders").alias("orders_after"), F.col("old.net_revenue").alias("revenue_before"),
        F.col("new.net_revenue").alias("revenue_after"))
