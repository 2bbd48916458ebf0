"""Corrections of stored facts: any condition and values, by month, all or nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.operators.tables import TableStore
from martforge.plans import storage
from martforge.session import new_work_dir

SCHEMA = "id long, at timestamp_ntz, status string, qty int, month date"


def row(i, month, status="ok", qty=1):
    at = dt.datetime(2025, month, 3) if month else None
    return i, at, status, qty, at.date().replace(day=1) if at else None


@pytest.fixture
def store(spark):
    s = TableStore(spark, new_work_dir(spark, "test-edits"))
    rows = [row(1, 1), row(2, 1, "bad"), row(3, 2, "bad"), row(4, 3), row(5, None, "bad"), row(6, 4, None)]
    s.publish("silver", "t", spark.createDataFrame(rows, SCHEMA), partition_by=["month"])
    return s


def update(store, condition, **values):
    return storage.update_where(store, "silver", "t", condition, values, "month", "at", "id")


def content(store):
    return {r.id: (r.at and r.at.month, r.month and r.month.month, r.status, r.qty)
            for r in store.read("silver", "t").collect()}


def test_only_months_with_changed_rows_are_replaced(store):
    before, files = content(store), set(store.current_paths("silver", "t"))
    # New values see the row as it was: qty doesn't see the new status.
    months = update(store, F.col("status") == "bad", status=F.lit("good"), qty=F.length("status"))
    assert {m and m.month for m in months} == {1, 2, None}
    want = before | {2: (1, 1, "good", 3), 3: (2, 2, "good", 3), 5: (None, None, "good", 3)}
    assert content(store) == want
    paths = store.current_paths("silver", "t")
    assert len(paths) == 5 and not files & set(paths)
    assert {p.split("/")[-1] for p in paths if "-b-" in p} == {"month=2025-03-01", "month=2025-04-01"}
    # Again, and with a condition that is null or changes no value, nothing is written.
    assert update(store, F.col("status") == "bad", status=F.lit("good")) == []
    assert update(store, F.lit(None).cast("boolean"), qty=F.lit(9)) == []
    assert update(store, F.lit(True), qty=F.col("qty")) == []
    assert store.current_paths("silver", "t") == paths


def test_a_row_moves_to_the_month_of_its_new_time(store):
    update(store, F.col("id") == 4, at=F.lit(dt.datetime(2025, 1, 9)).cast("timestamp_ntz"))
    got = content(store)
    assert got[4] == (1, 1, "ok", 1) and len(got) == 6
    assert not any("month=2025-03" in p for p in store.current_paths("silver", "t"))
    update(store, F.col("id") == 4, at=F.lit(dt.datetime(2025, 3, 9)).cast("timestamp_ntz"))
    assert content(store)[4] == (3, 3, "ok", 1) and len(content(store)) == 6


def test_a_failure_leaves_the_table_as_it_was(store):
    before, paths = content(store), store.current_paths("silver", "t")
    with pytest.raises(Exception, match="stopped"):
        update(store, F.lit(True), status=F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise("x"))
    assert content(store) == before and store.current_paths("silver", "t") == paths
    assert [r.status for r in store.audit_log().collect()] == ["FAILED"]


def test_edits_end_with_a_rebuild_and_survive_compaction(spark, store):
    update(store, F.col("id") == 1, qty=F.lit(7))
    update(store, F.col("id") == 2, qty=F.lit(8))
    edited = content(store)
    assert (edited[1][3], edited[2][3]) == (7, 8)
    store.compact("silver", "t", partition_by=["month"])
    assert content(store) == edited and len(store.current_paths("silver", "t")) == 1
    store.publish("silver", "t", spark.createDataFrame([row(9, 1)], SCHEMA), partition_by=["month"])
    assert set(content(store)) == {9}
