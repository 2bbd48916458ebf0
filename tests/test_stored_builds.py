"""Silver and gold builds replace stored tables, keep an audit record and survive failures."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.functions.exprs import canonical_text
from martforge.operators import checks
from martforge.operators.tables import TableStore
from martforge.plans import bronze
from martforge.session import new_work_dir
from tests.conftest import data_dir


@pytest.fixture
def store(spark):
    return TableStore(spark, new_work_dir(spark, "test-builds"), jobs.RUN_ID)


def _statuses(store):
    return sorted((r.table_name, r.status) for r in store.audit_log().collect())


def test_a_silver_build_is_stored_by_month_with_an_audit_record(spark, store):
    rows = jobs.silver_fact_order_items(spark, data_dir("sf0.001"), store)
    (path,) = store.current_paths("silver", "fact_order_items")
    assert all(n.startswith("order_month=") for n in store.fs.list_dirs(path))
    (run,) = store.audit_log().collect()
    assert (run.table_name, run.status, run.rows_upserted) == ("fact_order_items", "SUCCESS", rows.count())


def test_a_failed_build_keeps_the_mart(spark, store):
    before = jobs.gold_cart_funnel(spark, data_dir("sf0.001"), store).count()
    with pytest.raises(Exception):
        jobs.gold_cart_funnel(spark, store.root + "/nowhere", store)
    assert store.read("gold", "cart_funnel").count() == before > 0
    assert _statuses(store) == [("cart_funnel", "FAILED"), ("cart_funnel", "SUCCESS"), ("dim_date", "SUCCESS")]


def test_every_date_of_a_mart_is_in_the_calendar(spark, store):
    mart = jobs.gold_payment_summary(spark, data_dir("sf0.001"), store)
    assert mart.join(store.read("gold", "dim_date"), "date_key", "left_anti").count() == 0 < mart.count()


def test_the_calendar_grows_without_rewriting_days(spark, store):
    days = jobs.gold_dim_date(spark, data_dir("sf0.001"), store)
    kept = days.filter("month > 1").withColumn("day_name", F.lit("kept"))
    store.publish("gold", "dim_date", kept)
    again = jobs.gold_dim_date(spark, data_dir("sf0.001"), store)
    assert again.count() == again.select("date_key").distinct().count() == days.count()
    assert again.filter("day_name = 'kept'").count() == days.filter("month > 1").count()


def test_a_missing_source_is_logged(spark, store):
    with pytest.raises(Exception):
        bronze.load_in_runs(spark, store, store.root + "/nowhere", "shop_orders")
    assert [status for _, status in _statuses(store)] == ["FAILED"]


def test_a_clustered_rewrite_replaces_the_table(spark, store):
    root = data_dir("sf0.001")
    for build in (jobs.silver_fact_order_items, jobs.silver_fact_cart_items, jobs.silver_fact_payments):
        build(spark, root, store)
    old = {n: set(store.current_paths("silver", n)) for n in ("fact_order_items", "fact_payments")}
    counts = {r.table_name: r.rows for r in jobs.compact_clustered_facts(spark, root, store).collect()}
    assert len(counts) == 3
    for name, paths in old.items():
        assert not paths & set(store.current_paths("silver", name))
        assert store.read("silver", name).count() == counts[name] == spark.read.parquet(*paths).count()


def test_constraints_report_missing_values_and_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (2, "c")], "id int, name string")
    found = {(r.rule, r.column_name): (r.violations, r.ok) for r in checks.check_constraints(
        [("t", rows, ("id",), ("id", "name"), ())]).collect()}
    assert found == {("primary_key", "id"): (2, False), ("not_null", "id"): (1, False),
                     ("not_null", "name"): (1, False)}
    with pytest.raises(checks.CheckFailed):
        checks.check_constraints([("t", rows, ("id",), (), ())], strict=True)


def test_numbers_are_rounded_once(spark):
    row = spark.range(1).select(F.lit(1.0149999999).alias("a"), F.lit(Decimal("1.025")).alias("b"),
                                F.lit(7).alias("c"))
    assert list(row.select(*[canonical_text(F.col(c), row.schema[c].dataType) for c in row.columns])
                .first()) == ["1.01", "1.02", "7.00"]


def test_exact_fingerprints_tell_apart_what_normalised_ones_do_not(spark):
    a, b = (spark.range(1).select(F.lit(Decimal(v)).alias("v")) for v in ("1.0010", "1.0011"))
    assert checks.fingerprint(a).first() == checks.fingerprint(b).first()
    assert checks.fingerprint(a, exact=True).first() != checks.fingerprint(b, exact=True).first()


def test_exact_fingerprints_count_copies_and_nulls(spark):
    kind = "a int, b int, c array<int>, d string"
    one = [(1, None, [1, None], "x"), (2, 3, None, None)]
    others = [one + one[:1], [(None, 1, [1, None], "x"), one[1]], [(1, None, [None, 1], "x"), one[1]],
              [(1, None, [1, None], None), (2, 3, None, "x")], []]
    first, again, *prints = [checks.fingerprint(spark.createDataFrame(rows, kind), exact=True).first()
                             for rows in (one, one[::-1], *others)]
    assert first == again
    assert len({first.digest, *(p.digest for p in prints)}) == 1 + len(others)


def test_facts_by_month_are_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def note(k):
        seen.add(1)
        return k % 3

    rows = spark.range(60, numPartitions=4).withColumn("month", F.udf(note, "long").asNondeterministic()("id"))
    store = TableStore(spark, str(tmp_path))
    assert store.publish("silver", "t", rows, partition_by=["month"], balance_by=["month"],
                         sort_within=["month", "id"]) == 60
    assert seen.value == 60
    assert {(r.id, r.month) for r in store.read("silver", "t").collect()} == {(k, k % 3) for k in range(60)}
