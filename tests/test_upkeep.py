"""Stored tables brought up to date equal a full build, whatever the batches and after a failure."""

from __future__ import annotations

import datetime as dt

import pytest

from martforge import jobs
from martforge.operators.tables import TableStore
from martforge.plans import bronze, upkeep
from martforge.session import new_work_dir
from martforge.sources.landed import scan_table
from tests.conftest import data_dir

SINCE = dt.datetime(2025, 12, 1)
TABLES = {**upkeep.TABLES, "dim_date": ("gold", ("date_key",), None)}


# Orders and carts of a few months only, as each day of a mart has its own folder.
FIRST_DAY = "timestamp_ntz '2025-11-10 00:00:00'"
RECENT = {"shop_orders": "order_datetime", "carts": "created_at"}


@pytest.fixture(scope="module")
def landed(spark):
    rows = {name: scan_table(spark, data_dir("sf0.001"), name) for name in upkeep.SOURCES}
    return {name: r.filter(f"{RECENT[name]} >= {FIRST_DAY}") if name in RECENT else r for name, r in rows.items()}


def until(landed, time):
    return {n: bronze.landed_in(r, None, time) if "_ingested_at" in r.columns else r for n, r in landed.items()}


def built(spark, landed):
    store = TableStore(spark, new_work_dir(spark, "test-upkeep"))
    upkeep.build(store, landed, jobs.T, jobs.AS_OF)
    return store


def contents(store):
    """Every table's rows by key."""
    out = {}
    for name, (layer, key, _) in TABLES.items():
        rows = [r.asDict() for r in store.read(layer, name).drop("_loaded_at").collect()]
        out[name] = {tuple(r[k] for k in key): r for r in rows}
        assert len(out[name]) == len(rows)
    return out


def test_refresh_in_batches(spark, landed, monkeypatch):
    before_since, half = SINCE - dt.timedelta(microseconds=1), SINCE + dt.timedelta(days=20)
    store = built(spark, until(landed, before_since))
    start, end = contents(store), contents(built(spark, landed))

    # A run that stops between silver and gold leaves the marts as they were, and is repeated.
    publish = store.publish

    def stop(layer, table, *args, **kwargs):
        if table == "daily_sales_summary":
            raise RuntimeError("stopped")
        return publish(layer, table, *args, **kwargs)

    monkeypatch.setattr(store, "publish", stop)
    with pytest.raises(RuntimeError):
        upkeep.refresh(store, until(landed, half), before_since, jobs.T, jobs.AS_OF)
    monkeypatch.setattr(store, "publish", publish)
    stopped = contents(store)
    upkeep.refresh(store, until(landed, half), before_since, jobs.T, jobs.AS_OF)
    middle = contents(store)
    assert stopped["fact_order_items"] == middle["fact_order_items"] != start["fact_order_items"]
    assert stopped["daily_sales_summary"] == start["daily_sales_summary"] != middle["daily_sales_summary"]

    files = {n: set(store.current_paths(layer, n)) for n, (layer, _, _) in upkeep.TABLES.items()}
    report = {r.table_name: r for r in upkeep.refresh(store, landed, half, jobs.T, jobs.AS_OF).collect()}
    assert contents(store) == end
    assert report.keys() == TABLES.keys()
    for name, r in report.items():
        old, new = middle[name], end[name]
        assert (r.layer, r.rows_before, r.rows_after) == (TABLES[name][0], len(old), len(new))
        assert (r.added, r.removed) == (len(new.keys() - old.keys()), len(old.keys() - new.keys())), name
        assert r.changed == sum(old[k] != new[k] for k in old.keys() & new.keys()), name

    # Only days with a difference were written again.
    def days(rows):
        return {str(r["order_date"]) for r in rows}

    old, new = middle["daily_sales_summary"], end["daily_sales_summary"]
    differ = days(rows.get(k) for k in old.keys() | new.keys() if old.get(k) != new.get(k)
                  for rows in (old, new) if k in rows)
    written = set(store.current_paths("gold", "daily_sales_summary")) - files["daily_sales_summary"]
    assert {p.rsplit("=")[-1] for p in written} == differ & days(new.values()) != days(new.values())

    files = {n: store.current_paths(layer, n) for n, (layer, _, _) in upkeep.TABLES.items()}
    again = upkeep.refresh(store, landed, half, jobs.T, jobs.AS_OF).collect()
    assert all(r.added == r.removed == r.changed == 0 for r in again)
    assert files == {n: store.current_paths(layer, n) for n, (layer, _, _) in upkeep.TABLES.items()}
