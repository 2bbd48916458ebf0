"""Edge cases on small hand-made rows (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions.exprs import flag_to_bool
from martforge.operators import checks
from martforge.operators import incremental as inc
from martforge.operators.tables import TableStore
from martforge.plans import gold, metrics, silver
from martforge.session import new_work_dir
from martforge.streaming import rollup

D = dt.datetime


def test_flags(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "f tinyint")
    assert [r[0] for r in df.select(flag_to_bool("f")).collect()] == [False, True, True, None]


def test_default_address_lowest_id_and_none(spark):
    customers = spark.createDataFrame(
        [(1, "A", "B", "a@x", "1", None, None, D(2024, 1, 1)),
         (2, "C", None, "c@x", "2", None, None, D(2024, 1, 1)),
         (3, "E", "F", "e@x", "3", None, None, D(2024, 1, 1))],
        "customer_id long, first_name string, last_name string, email string, phone string, "
        "pan string, gstin string, created_at timestamp_ntz")
    addr = spark.createDataFrame(
        [(11, 1, "l1", None, 5, "560001", 2), (10, 1, "l0", None, 5, "560002", 1),
         (12, 1, "l2", None, 5, "560003", 0), (20, 2, "m", None, 6, "110001", None),
         (30, 9, "orphan", None, 7, "400001", 1)],
        "address_id long, customer_id long, line1 string, line2 string, city_id long, "
        "pincode string, is_default tinyint")
    out = {r.customer_id: r for r in silver.dim_customer(customers, addr).collect()}
    assert out[1].default_address_id == 10 and out[1].full_name == "A B"
    assert out[2].default_address_id is None and out[2].full_name is None
    assert out[3].default_address_id is None and len(out) == 3


def test_tax_profile_in_force_boundaries(spark):
    as_of = dt.date(2026, 3, 1)
    v = spark.createDataFrame([(100, 1, "SKU-100-M", Decimal("9.99"), Decimal("8.99"), 1,
                                D(2024, 1, 1))],
                              "variant_id long, product_id long, sku string, mrp decimal(12,2), "
                              "selling_price decimal(12,2), is_active tinyint, "
                              "created_at timestamp_ntz")
    p = spark.createDataFrame([(1, 7, 8, "Tee", None, 0, D(2024, 1, 1))],
                              "product_id long, category_id int, brand_id int, "
                              "product_name string, description string, is_active tinyint, "
                              "created_at timestamp_ntz")
    cats = spark.createDataFrame([(7, "Apparel")], "category_id int, category_name string")
    brands = spark.createDataFrame([(9, "Other")], "brand_id int, brand_name string")
    tax = spark.createDataFrame(
        [(1, "B", Decimal("0.1250"), as_of, None), (1, "A", Decimal("0.1800"), as_of, None),
         (1, "Z", Decimal("0.0500"), dt.date(2025, 1, 1), as_of),
         (1, "F", Decimal("0.2800"), dt.date(2026, 3, 2), None)],
        "product_id long, hsn_code string, gst_rate decimal(5,4), effective_from date, "
        "effective_to date")
    r = silver.dim_product(v, p, cats, brands, tax, as_of).collect()[0]
    assert r.hsn_code == "A" and r.gst_rate == Decimal("0.18")
    assert r.brand_name is None and r.category_name == "Apparel"
    assert r.product_is_active is False and r.variant_is_active is True
    tax2 = tax.filter("hsn_code = 'B'")
    r2 = silver.dim_product(v, p, cats, brands, tax2, as_of).collect()[0]
    assert r2.gst_rate == Decimal("0.13")


def _rows(spark, data):
    return spark.createDataFrame(
        data, "k long, updated_at timestamp_ntz, v string, _ingested_at timestamp_ntz, "
              "_source_system string, _batch_id string")


def test_id_cursor_loses_late_rows_and_keeps_first_version(spark):
    t1, t2, t3 = D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)
    rows = _rows(spark, [(5, t1, "a", t1, "mysql", "b1"), (5, t1, "a", t1, "mysql", "b1"),
                         (7, t1, "b", t1, "mysql", "b1"),
                         (6, t2, "late", t2, "mysql", "b2"), (5, t2, "edit", t2, "mysql", "b2"),
                         (9, t3, "c", t3, "mysql-replica", "b3")])
    read = inc.rows_past_cursor_by_id(rows, "k", 0)
    stored = inc.insert_if_absent(read.limit(0), read, ["k"])
    got = sorted((r.k, r.v) for r in stored.collect())
    assert got == [(5, "a"), (7, "b"), (9, "c")]
    again = inc.insert_if_absent(stored, read, ["k"])
    assert again.count() == 0


def test_timestamp_id_cursor_safe_on_ties(spark):
    t, b1, b2 = D(2024, 1, 1, 0, 0), D(2024, 1, 2), D(2024, 1, 3)
    rows = _rows(spark, [(1, t, "x", b1, "mysql", "b1"), (2, t, "x", b1, "mysql", "b1"),
                         (3, t, "x", b2, "mysql", "b2"), (2, t, "again", b2, "mysql", "b2"),
                         (4, D(2023, 12, 31), "old", b2, "mysql", "b2")])
    read = {(r.k, r.v) for r in inc.rows_past_cursor_by_timestamp_id(
        rows, "updated_at", "k", inc.EPOCH, 0).collect()}
    assert read == {(1, "x"), (2, "x"), (3, "x")}


def test_upsert_null_wins_and_source_system_kept(spark):
    schema = "k long, v string, _ingested_at timestamp_ntz, _source_system string, _batch_id string"
    target = spark.createDataFrame([(1, "old", D(2024, 1, 1), "mysql", "b1"),
                                    (2, "keep", D(2024, 1, 1), "mysql", "b1")], schema)
    batch = spark.createDataFrame([(1, None, D(2024, 1, 2), "mysql-replica", "b2"),
                                   (3, "new", D(2024, 1, 2), "mysql-replica", "b2"),
                                   (3, "newer", D(2024, 1, 3), "mysql", "b3")], schema)
    out = {r.k: r for r in inc.upsert(target, batch, ["k"]).collect()}
    assert out[1].v is None and out[1]._source_system == "mysql" and out[1]._batch_id == "b2"
    assert out[2].v == "keep"
    assert out[3].v == "newer" and out[3]._source_system == "mysql-replica"


def test_failed_publish_keeps_old_table_and_logs_failure(spark):
    store = TableStore(spark, new_work_dir(spark, "test-store"))
    store.rebuild("gold", "t", lambda: spark.range(3))

    def broken():
        return spark.range(3).select((F.col("id") / F.lit(0)).alias("id"))

    with pytest.raises(Exception):
        store.rebuild("gold", "t", broken)
    assert store.read("gold", "t").count() == 3
    log = {r.status: r for r in store.audit_log().collect()}
    assert set(log) == {"SUCCESS", "FAILED"}
    assert len(log["FAILED"].error_message) <= 2000 and log["SUCCESS"].rows_upserted == 3


def _fact(spark, rows):
    return spark.createDataFrame(
        rows, "order_id long, order_datetime timestamp_ntz, order_status string, channel string, "
              "qty int, line_total decimal(12,2)")


def test_rollup_stale_after_status_change_until_refresh(spark):
    store = TableStore(spark, new_work_dir(spark, "test-rollup"))
    day = D(2024, 5, 1, 10)
    before = _fact(spark, [(1, day, "PLACED", "WEB", 1, Decimal("10.00")),
                           (2, day, "PLACED", "APP", 2, Decimal("5.00"))])
    rollup.backfill(store, before)
    rollup.append(store, _fact(spark, [(3, day, "PLACED", "WEB", 1, Decimal("1.00"))]))
    now = _fact(spark, [(1, day, "PLACED", "WEB", 1, Decimal("10.00")),
                        (2, day, "CANCELLED", "APP", 2, Decimal("5.00")),
                        (3, day, "PLACED", "WEB", 1, Decimal("1.00"))])
    stale = {r.channel: r.net_revenue for r in rollup.merge(rollup.read(store)).collect()}
    assert stale == {"WEB": Decimal("11"), "APP": Decimal("5")}
    total = checks.check_rollup_total(rollup.read(store), now).collect()[0]
    assert total.ok is False
    rollup.refresh(store, now, None, None)
    fresh = {r.channel: r.net_revenue for r in rollup.merge(rollup.read(store)).collect()}
    assert fresh == {"WEB": Decimal("11")}


def test_fingerprint_laws(spark):
    a = spark.createDataFrame([("x", None), (None, "NULL")], "p string, q string")
    b = spark.createDataFrame([(None, "NULL"), ("x", None)], "p string, q string")
    c = spark.createDataFrame([("NULL", None), (None, "x")], "p string, q string")
    d = spark.createDataFrame([("x", None), ("x", None), (None, "NULL")], "p string, q string")
    fa, fb, fc, fd = (checks.fingerprint(x).collect()[0] for x in (a, b, c, d))
    assert fa.digest == fb.digest and fa.digest != fc.digest and fa.digest != fd.digest
    cmp = checks.compare_results(a, d).collect()[0]
    assert (cmp.only_in_a, cmp.only_in_b, cmp.same) == (0, 1, False)


def test_strict_check_raises(spark):
    src = spark.range(5)
    with pytest.raises(checks.CheckFailed):
        checks.check_row_counts([("t", src, src.limit(4))], strict=True)


def test_calendar_iso_week_and_leap_day(spark):
    f = spark.createDataFrame([(D(2020, 6, 1),)], "order_datetime timestamp_ntz")
    c = spark.createDataFrame([(D(2021, 1, 3), D(2021, 1, 3), None)],
                              "cart_created_at timestamp_ntz, cart_updated_at timestamp_ntz, "
                              "abandoned_at timestamp_ntz")
    p = spark.createDataFrame([(None,)], "paid_at timestamp_ntz")
    cal = {r.full_date: r for r in gold.dim_date(f, c, p).collect()}
    assert len(cal) == 366 + 365
    r = cal[dt.date(2021, 1, 3)]
    assert (r.week_of_year, r.day_of_week, r.is_weekend, r.day_name) == (53, 7, True, "Sunday")
    assert dt.date(2020, 2, 29) in cal and cal[dt.date(2020, 2, 29)].date_key == 20200229


def test_exact_ratio_half_up(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 0),
                                (Decimal("1.00"), 3)], "n decimal(16,2), d bigint")
    got = [r[0] for r in df.select(metrics.exact_ratio(F.col("n"), 2, F.col("d"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, Decimal("0.33")]


VERSIONS = "k long, v string, _ingested_at timestamp_ntz, _source_system string, _batch_id string"


def _versions_store(spark, label):
    from martforge.plans import bronze
    spec = bronze.LoadSpec("t", "t", "upsert", ("k",))
    store = TableStore(spark, new_work_dir(spark, label))
    first = spark.createDataFrame([(1, "placed", D(2024, 1, 1), "mysql", "b1"),
                                   (2, "placed", D(2024, 1, 1), "mysql", "b1")], VERSIONS)
    second = spark.createDataFrame([(1, None, D(2024, 1, 2), "mysql-replica", "b2")], VERSIONS)
    return store, spec, first, second


def _versions(store, spec):
    from martforge.plans import bronze
    return {r.k: (r.v, r._source_system, r._batch_id) for r in bronze.read_table(store, spec).collect()}


def test_applying_an_old_batch_again_changes_nothing(spark):
    from martforge.plans import bronze
    store, spec, first, second = _versions_store(spark, "test-old-batch")
    want = {1: (None, "mysql", "b2"), 2: ("placed", "mysql", "b1")}
    for batch in (first, second, first):
        bronze.load(store, spec, batch)
    assert _versions(store, spec) == want
    bronze.compact_table(store, spec)
    assert len(store.current_paths("bronze", "t")) == 1 and _versions(store, spec) == want
    bronze.load(store, spec, first)
    assert _versions(store, spec) == want
    counts = [r.rows_upserted for r in store.audit_log().orderBy("started_at").collect()]
    assert sorted(counts) == [1, 2, 2, 2]


def test_a_write_that_stops_leaves_the_old_table_and_reading_changes_no_file(spark):
    import os

    from martforge.plans import bronze
    store, spec, first, second = _versions_store(spark, "test-stopped")
    bronze.load(store, spec, first)
    before = _versions(store, spec)
    bronze.load(store, spec, second)
    folder = store.current_paths("bronze", "t")[-1].replace("file:", "")
    os.rename(f"{folder}/_SUCCESS", f"{folder}/_not_finished")
    assert _versions(store, spec) == before

    def files():
        top = store.table_dir("bronze", "t").replace("file:", "")
        return sorted(os.path.join(d, n) for d, _, names in os.walk(top) for n in names)

    listed = files()
    _versions(store, spec)
    assert files() == listed


def test_canonical_numbers_and_times(spark):
    from martforge.functions.exprs import canonical_text
    df = spark.createDataFrame(
        [(Decimal("2.345"), 7, 1.125, D(2024, 1, 2, 3, 4, 5, 678), dt.date(2024, 1, 2))],
        "d decimal(12,3), i int, x double, t timestamp_ntz, day date")
    row = df.select(*[canonical_text(F.col(f.name), f.dataType) for f in df.schema.fields]).first()
    assert list(row) == ["2.34", "7.00", "1.12", "2024-01-02 03:04:05", "2024-01-02"]
    fp = checks.fingerprint(df).first()
    assert fp.rows == 1 and len(fp.digest) == 64


def test_appends_rewrite_nothing_until_compaction_is_asked_for(spark):
    store = TableStore(spark, new_work_dir(spark, "test-compact"))
    store.publish("bronze", "t", spark.range(0, 1))
    for i in range(1, 70):
        store.publish("bronze", "t", spark.range(i, i + 1).coalesce(1), append=True)
    assert len(store.current_paths("bronze", "t")) == 70
    assert store.compact("bronze", "t") == 70
    assert len(store.current_paths("bronze", "t")) == 1
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == list(range(70))


def test_a_month_with_most_rows_is_written_by_several_tasks(spark):
    import os
    store = TableStore(spark, new_work_dir(spark, "test-month"))
    rows = spark.range(20_000).selectExpr("id", "if(id < 100, 1, 2) as month")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.publish("silver", "t", rows, partition_by=["month"], range_by=["month", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = store.current_paths("silver", "t")[0].replace("file:", "") + "/month=2"
    assert len([n for n in os.listdir(folder) if n.endswith(".parquet")]) > 1


def test_conform_selects_renames_and_casts(spark):
    from martforge.operators.relational import conform
    df = spark.createDataFrame([(1, "7", "x")], "a int, b string, extra string")
    out = conform(df, "id bigint, b int, missing string", renames={"a": "id"})
    assert out.dtypes == [("id", "bigint"), ("b", "int"), ("missing", "string")]
    assert tuple(out.first()) == (1, 7, None)


def test_session_time_zone_does_not_shift_days(spark, root):
    from martforge.plans import analytics
    utc = sorted(tuple(r) for r in analytics.daily_revenue(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ist = sorted(tuple(r) for r in analytics.daily_revenue(spark, root).collect())
        months = sorted(tuple(r) for r in analytics.monthly_units(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ist == utc
    assert months == sorted(tuple(r) for r in analytics.monthly_units(spark, root).collect())


def test_calendar_of_empty_facts_is_empty(spark):
    f = spark.createDataFrame([], "order_datetime timestamp_ntz")
    c = spark.createDataFrame([], "cart_created_at timestamp_ntz, cart_updated_at timestamp_ntz, "
                                  "abandoned_at timestamp_ntz")
    p = spark.createDataFrame([(None,)], "paid_at timestamp_ntz")
    assert gold.dim_date(f, c, p).count() == 0
