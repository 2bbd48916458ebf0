"""Laws of the incremental loads and the streaming rollup on the sf0.001 tables."""

from __future__ import annotations

import pytest

from martforge.operators.tables import TableStore
from martforge.plans import bronze
from martforge.session import new_work_dir
from martforge.sources.landed import scan_table
from martforge.streaming import rollup
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def _load(spark, name, runs):
    store = TableStore(spark, new_work_dir(spark, f"law-{name}-{runs}"))
    bronze.load_in_runs(spark, store, SMALL, name, runs)
    return store


@pytest.mark.parametrize("name", ["order_items", "carts", "shop_orders"])
def test_any_split_into_runs_gives_the_same_table(spark, name):
    spec = bronze.SPECS[name]
    one = spark_rows(bronze.read_table(_load(spark, name, 1), spec))
    three = spark_rows(bronze.read_table(_load(spark, name, 3), spec))
    assert len(one) > 0
    assert_same_rows(three, one)


@pytest.mark.parametrize("name", ["cart_items", "order_items"])
def test_crash_between_publish_and_cursor_replays_without_duplicates(spark, monkeypatch, name):
    spec = bronze.SPECS[name]
    src = scan_table(spark, SMALL, spec.source)
    store = TableStore(spark, new_work_dir(spark, f"law-crash-{name}"))

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the cursor was saved")

    with monkeypatch.context() as m:
        m.setattr(bronze, "save_cursor", crash)
        with pytest.raises(RuntimeError):
            bronze.load(store, spec, src)
    assert bronze.cursor_of(store, spec) == (0, bronze.inc.EPOCH)
    bronze.load(store, spec, src)
    clean = TableStore(spark, new_work_dir(spark, f"law-clean-{name}"))
    bronze.load(clean, spec, src)
    assert_same_rows(spark_rows(bronze.read_table(store, spec)),
                     spark_rows(bronze.read_table(clean, spec)))
    assert bronze.cursor_of(store, spec) == bronze.cursor_of(clean, spec)


def test_replaying_a_loaded_batch_changes_nothing(spark):
    spec = bronze.SPECS["order_items"]
    src = scan_table(spark, SMALL, spec.source)
    store = TableStore(spark, new_work_dir(spark, "law-replay"))
    bronze.load(store, spec, src)
    before = spark_rows(bronze.read_table(store, spec))
    bronze.load(store, spec, src)
    assert_same_rows(spark_rows(bronze.read_table(store, spec)), before)


def test_stream_restart_counts_each_line_once(spark):
    from martforge import jobs
    from martforge.plans import analytics
    work = new_work_dir(spark, "law-stream")
    fact, out, ckpt = f"{work}/fact", f"{work}/out", f"{work}/ckpt"
    first, second = jobs._line_blocks(spark, SMALL)
    first.write.parquet(fact)
    schema = spark.read.parquet(fact).schema
    rollup.stream(spark, fact, out, ckpt, schema)
    rollup.stream(spark, fact, out, ckpt, schema)
    second.write.mode("append").parquet(fact)
    rollup.stream(spark, fact, out, ckpt, schema)
    rollup.stream(spark, fact, out, ckpt, schema)
    got = spark_rows(rollup.merge(rollup.read_stream_output(spark, out)))
    want = spark_rows(analytics.daily_channel_revenue(spark, SMALL))
    assert_same_rows(got, want)
