"""The stock load, pushed-down cursors, length rules and variant attributes on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martforge import jobs
from martforge.operators import checks
from martforge.operators import incremental as inc
from martforge.operators.tables import TableStore
from martforge.plans import bronze, metrics, silver
from martforge.plans.sql import expected_sql
from martforge.session import new_work_dir
from martforge.sources.landed import scan_table
from martforge.sources.schemas import LANDED_SCHEMAS
from tests.compare import assert_same_rows, duck_rows, spark_rows


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def test_late_rows_of_a_stock_count_are_kept(spark):
    def stock(variant, on_hand, updated, landed):
        return 1, variant, on_hand, 0, updated, landed, "mysql", f"b{landed:%d%H}"

    night = day(5)
    batches = [[stock(1, 10, day(4), day(4, 1)), stock(2, 20, day(4), day(4, 1))],
               [stock(1, 11, night, day(5, 1))],
               # Lands an hour late with the same time as the rest of the count, as does an older row.
               [stock(2, 21, night, day(5, 2)), stock(3, 30, day(3), day(5, 2)), stock(1, 9, day(3), day(5, 2))]]
    spec = bronze.SPECS["inventory"]
    for runs in (batches, [sum(batches, [])], [*batches, batches[0]]):
        store = TableStore(spark, new_work_dir(spark, "test-stock"))
        for batch in runs:
            bronze.load(store, spec, spark.createDataFrame(batch, LANDED_SCHEMAS["inventory"]))
        got = {r.variant_id: r.on_hand for r in bronze.read_table(store, spec).collect()}
        assert got == {1: 11, 2: 21, 3: 30}
        assert bronze.cursor_of(store, spec) == (None, night)


def test_any_split_of_the_stock_load_gives_the_latest_counts(spark, root, duck):
    latest = "SELECT warehouse_id, variant_id, on_hand FROM inventory QUALIFY row_number() OVER (" \
             "PARTITION BY warehouse_id, variant_id ORDER BY updated_at DESC, _ingested_at DESC) = 1"
    for runs in (1, 3):
        store = TableStore(spark, new_work_dir(spark, "test-stock-runs"))
        bronze.load_in_runs(spark, store, root, "inventory", runs)
        got = bronze.read_table(store, bronze.SPECS["inventory"]).select("warehouse_id", "variant_id", "on_hand")
        assert_same_rows(spark_rows(got), duck_rows(duck, latest))


def test_stored_cursors_reach_the_scan(spark, root):
    def scanned(rows):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        return [line.split("PushedFilters: ")[1] for line in plan.splitlines() if "PushedFilters: " in line]

    by_id = scanned(inc.rows_past_cursor_by_id(scan_table(spark, root, "order_items"), "order_item_id", 41))
    assert by_id and all("GreaterThan(order_item_id,41)" in p for p in by_id)
    carts = scan_table(spark, root, "carts")
    by_pair = scanned(inc.rows_past_cursor_by_timestamp_id(carts, "updated_at", "cart_id", day(2), 7))
    assert by_pair and all("GreaterThan(updated_at,2025-01-02" in p for p in by_pair)


def test_length_rules(spark):
    rows = [("é" * 5,), ("abc   ",), ("abcdef  ",), ("abcdef",), (None,)]
    got = checks.check_text_lengths({"t": spark.createDataFrame(rows, "a string").selectExpr("a", "a as b")},
                                    {"t": {"a": 5, "b": 6}})
    assert {tuple(r) for r in got.collect()} == {("t", "a", 5, 6, 2, False), ("t", "b", 6, 6, 0, True)}
    with pytest.raises(checks.CheckFailed):
        checks.check_text_lengths({"t": spark.createDataFrame(rows, "a string")}, {"t": {"a": 5}}, strict=True)


def test_attributes_with_dangling_ids_and_other_spellings(spark):
    links = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 9, 1), (5, 1, 99), (6, 1, 4)],
                                  LANDED_SCHEMAS["variant_attribute_values"])
    names = spark.createDataFrame([(1, "Color"), (2, "Size")], LANDED_SCHEMAS["attributes"])
    # Value 4 is listed under another attribute than the one it is used for.
    values = spark.createDataFrame([(1, 1, "Red"), (2, 1, "red "), (3, 1, "Teal"), (4, 2, "XL")],
                                   LANDED_SCHEMAS["attribute_values"])
    dim = silver.dim_variant_attribute(links, names, values)
    assert {(r.variant_id, r.attribute_name, r.value_text) for r in dim.collect()} == {
        (1, "Color", "Red"), (2, "Color", "red "), (3, "Color", "Teal"), (6, "Color", "XL")}
    sales = spark.createDataFrame([(k, 1, Decimal(k)) for k in range(1, 7)],
                                  "variant_id long, units_sold long, net_revenue decimal(16,2)")
    got = metrics.sales_by_attribute(sales, dim, "Color").collect()
    assert [(r.value_text, r.units, int(r.revenue)) for r in got] == [("Red", 2, 3), ("Teal", 1, 3), ("XL", 1, 6)]


@pytest.mark.parametrize("name", ["correct_order_lines", "check_text_lengths", "status_history",
                                  "refresh_daily_sales_summary", "load_cursors", "warehouse_build",
                                  "mark_order_returned", "paged_source_scan"])
def test_matches_expected_sql(spark, root, duck, name):
    got = spark_rows(getattr(jobs, name)(spark, root))
    assert got
    assert_same_rows(got, duck_rows(duck, expected_sql(name)))


def test_an_order_is_looked_up_by_its_place(spark, root, duck):
    from martforge.plans import analytics
    place = "SELECT i.order_id FROM order_items i JOIN shop_orders h USING (order_id) GROUP BY i.order_id, " \
            "i.order_item_id ORDER BY i.order_id LIMIT 1 OFFSET {}"
    for offset in (0, 137, 2000):
        assert analytics.sample_order(spark, root, offset) == duck_rows(duck, place.format(offset))[0][0]
