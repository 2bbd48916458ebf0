"""Plan shape: pushed cursor filters, pruned months and scans, and the stock load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martforge.operators import incremental as inc
from martforge.plans import analytics, storage
from martforge.session import new_work_dir
from martforge.sources.landed import scan_table

D = dt.datetime


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_parquet(spark, root):
    carts = scan_table(spark, root, "carts")
    plan = _plan(carts.filter(inc.after_cursor("updated_at", "cart_id", D(2024, 1, 1), 10)))
    assert "PushedFilters" in plan and "updated_at" in plan.split("PushedFilters")[1]


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(analytics.payment_status_by_method(spark, root))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "gateway_ref" not in schema and "paid_at" not in schema


def test_month_filter_prunes_partitions(spark, root):
    from martforge import jobs
    path = f"{new_work_dir(spark, 'test-months')}/fact"
    storage.store_by_month(jobs.silver_fact_order_items(spark, root), path, "order_datetime",
                           "order_item_id")
    df = spark.read.parquet(path).filter(F.col("month") == F.lit(dt.date(2024, 3, 1)))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(month" in plan
    assert df.count() > 0


def test_stock_load_by_timestamp_cursor_and_composite_key(spark):
    # Warehouse stock rows made up for the test.
    schema = ("warehouse_id int, variant_id long, on_hand int, reserved int, "
              "updated_at timestamp_ntz, _ingested_at timestamp_ntz, _source_system string, "
              "_batch_id string")
    t1, t2 = D(2024, 1, 1), D(2024, 1, 2)
    rows = spark.createDataFrame([
        (1, 100, 5, 0, t1, t1, "mysql", "b1"), (1, 101, 3, 1, t1, t1, "mysql", "b1"),
        (1, 100, 4, 0, t2, t2, "mysql", "b2"), (2, 100, 9, 2, t1, t2, "mysql", "b2"),
    ], schema)
    read = inc.rows_past_cursor_by_timestamp(rows, "updated_at", inc.EPOCH)
    merged = inc.upsert(read.limit(0), read, ["warehouse_id", "variant_id"])
    got = {(r.warehouse_id, r.variant_id): r.on_hand for r in merged.collect()}
    # The last row has the time of the cursor: it belongs to a count whose other rows landed before.
    assert got == {(1, 100): 4, (1, 101): 3, (2, 100): 9}


def test_lookup_copy_pushes_the_key_filter(spark, root):
    from martforge import jobs
    path = f"{new_work_dir(spark, 'test-lookup')}/by_order"
    fact = jobs.silver_fact_order_items(spark, root)
    n = storage.lookup_copy(fact, path, "order_id")
    assert n == fact.count()
    some = fact.agg(F.max("order_id")).first()[0]
    hit = storage.lookup_lines(spark, path, "order_id", some)
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id," in _plan(hit)
    assert hit.count() == fact.filter(F.col("order_id") == some).count()


def test_order_lookup_scans_are_bounded(spark, root):
    import re
    plan = _plan(analytics.order_lookup(spark, root))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "order_items" in ln]
    assert scans and all(re.search(r"order_item_id#\d+L >= \d+", ln) for ln in scans)


def test_lines_are_summed_per_order_before_the_shuffle(spark, root):
    import re
    plan = _plan(analytics.revenue_by_channel(spark, root))
    assert re.search(r"HashAggregate\(keys=\[order_id#\d+L\], functions=\[partial_sum", plan)


def test_command_line_lists_and_runs_jobs(capsys, spark, root):
    from martforge.__main__ import main
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "revenue_by_channel" in names and "warehouse_build" in names
    assert main(["run", root, "payment_status_by_method", "--rows", "3"]) == 0
    assert "payment_method" in capsys.readouterr().out
