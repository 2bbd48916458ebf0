"""Persons behind customer records, status periods and the components below them, on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from martforge.operators.components import connected_components
from martforge.operators.places import slice_rows, with_places
from martforge.operators.tables import TableStore
from martforge.plans import history
from martforge.session import new_work_dir


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    random = np.random.default_rng(4)
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(1000, 4000)] + [(5, 5), (3, 7), (3999, 200)]
    links += random.integers(5000, 9000, (1500, 2)).tolist()
    links = [(int(a), int(b)) for a, b in links]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == union_find(nodes, [link for link in links if link[0] != link[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_status_periods_whatever_the_batches(spark):
    def day(n):
        return dt.datetime(2025, 1, n)

    seen = [("order", 1, "PLACED", day(1)), ("order", 1, "PLACED", day(2)), ("order", 1, "SHIPPED", day(3)),
            ("order", 1, "PLACED", day(4)), ("order", 2, "PLACED", day(2)), ("order", 2, "Placed ", day(4)),
            ("payment", 1, None, day(1)), ("payment", 1, None, day(2)), ("payment", 1, "SUCCESS", day(4))]
    want = {("order", 1, "PLACED", day(1), day(3)), ("order", 1, "SHIPPED", day(3), day(4)),
            ("order", 1, "PLACED", day(4), None), ("order", 2, "PLACED", day(2), day(4)),
            ("order", 2, "Placed ", day(4), None), ("payment", 1, None, day(1), day(4)),
            ("payment", 1, "SUCCESS", day(4), None)}
    for batches in ([[1, 2, 3, 4]], [[1], [2], [3], [4]], [[1, 2], [2, 3], [3, 4], [1], [4]], [[4], [1, 3], [2]]):
        store = TableStore(spark, new_work_dir(spark, "test-history"))
        for batch in batches:
            rows = spark.createDataFrame([r for r in seen if r[3].day in batch], history.SCHEMA)
            history.extend_history(store, rows)
        assert store.read("silver", history.TABLE).count() == len(seen)
        got = history.status_periods(store.read("silver", history.TABLE)).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_places_and_slices(spark):
    random = np.random.default_rng(1)
    rows = [(int(k), i) for i, k in enumerate(random.integers(0, 50, 3000))]
    frame = spark.createDataFrame(rows, "k long, i long").repartition(9)
    placed = {r.place: (r.k, r.i) for r in with_places(frame, ["k", "i"]).collect()}
    assert [placed[n] for n in range(len(rows))] == sorted(rows)
    got = sorted((r.k, r.i) for r in slice_rows(frame, ["k", "i"], 2990, 100).collect())
    assert got == sorted(rows)[2990:]
    assert with_places(frame.limit(0), ["k"]).count() == 0
