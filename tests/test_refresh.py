"""The daily sales mart brought up to date equals a full build, whatever the batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators.tables import TableStore
from martforge.plans import refresh
from martforge.session import new_work_dir
from martforge.sources.schemas import LANDED_SCHEMAS


def at(day):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


def item(i, order, landed, total, qty=1):
    money = Decimal(total)
    zero = Decimal(0)
    return (i, order, 1, 1, "1", Decimal("0.05"), qty, money, money, zero, zero, zero, zero, zero, money, at(landed),
            "mysql", f"b{landed}")


def header(order, day, status, landed, channel="WEB"):
    zero = Decimal(0)
    return (order, f"SO/{order}", None, None, 1, None, at(day), channel, "CARD", status, *[zero] * 8, at(landed),
            "mysql", f"b{landed}")


ITEMS = [item(1, 1, 1, 10), item(2, 1, 1, 5), item(3, 2, 1, 7), item(4, 3, 1, 9), item(5, 4, 1, 3), item(6, 9, 1, 1),
         item(7, 5, 3, 20), item(8, 2, 3, 2), item(3, 2, 4, 70, 9), item(7, 5, 3, 20)]
ORDERS = [header(1, 1, "PLACED", 1), header(2, 2, "PLACED", 1), header(3, 3, "PLACED", 1), header(4, 4, "PLACED", 1),
          # Later: a return, an order that moves to another day, a header for lines that waited for it, no change.
          header(1, 1, "RETURNED", 3), header(3, 5, "PLACED", 4), header(9, 6, "PLACED", 4, "APP"),
          header(5, 2, "PLACED", 3), header(4, 4, "PLACED", 4)]


@pytest.fixture(scope="module")
def landed(spark):
    return (spark.createDataFrame(ITEMS, LANDED_SCHEMAS["order_items"]),
            spark.createDataFrame(ORDERS, LANDED_SCHEMAS["shop_orders"]))


def until(frame, day):
    return frame.filter(F.col("_ingested_at") <= F.lit(at(day)).cast("timestamp_ntz"))


def built(spark, items, orders, day):
    store = TableStore(spark, new_work_dir(spark, "test-refresh"))
    refresh.build_daily_sales(store, until(items, day), until(orders, day))
    return store


def rows(store):
    mart = store.read("gold", refresh.TABLE).drop("_loaded_at")
    return sorted(tuple(r) for r in mart.select(*sorted(mart.columns)).collect())


@pytest.mark.parametrize("steps", [[4], [2, 3, 4], [3, 3, 4, 4]])
def test_refresh_equals_a_full_build(spark, landed, steps):
    items, orders = landed
    store, last = built(spark, items, orders, 1), 1
    before = store.read("gold", refresh.TABLE)
    rewritten = set()
    for day in steps:
        rewritten.update(refresh.refresh_daily_sales(store, until(items, day), until(orders, day), at(last)))
        last = day
    assert rows(store) == rows(built(spark, items, orders, 9))
    # The fourth day was looked at, but not written again; the third one lost its only order.
    assert {d.day - 1 for d in rewritten} == {1, 2, 3, 5, 6}
    changes = refresh.mart_changes(before, store.read("gold", refresh.TABLE)).collect()
    assert {(r.date_key, r.channel, r.change, r.orders_before, r.orders_after) for r in changes} == {
        (20250102, "WEB", "changed", 1, 0), (20250103, "WEB", "changed", 1, 2), (20250104, "WEB", "removed", 1, None),
        (20250106, "WEB", "added", None, 1), (20250107, "APP", "added", None, 1)}


def test_a_failed_refresh_keeps_the_mart(spark, landed, monkeypatch):
    items, orders = landed
    store = built(spark, items, orders, 1)
    before = rows(store)
    publish = store.publish

    def stop(layer, table, *args, **kwargs):
        if table == refresh.TABLE:
            raise RuntimeError("stopped")
        return publish(layer, table, *args, **kwargs)

    monkeypatch.setattr(store, "publish", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh_daily_sales(store, items, orders, at(1))
    assert rows(store) == before
    assert sorted(r.status for r in store.audit_log().collect()) == ["FAILED", "SUCCESS"]
