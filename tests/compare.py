"""Comparison of a Spark result with rows from the embedded SQL engine."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return Decimal(repr(v)).quantize(Decimal("0.000001"))
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, ordered=False):
    if ordered:
        assert actual == expected, _diff(actual, expected)
    else:
        assert Counter(actual) == Counter(expected), _diff(actual, expected)


def _diff(a, b):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"rows {len(a)} vs {len(b)}; only in spark {only_a}; only in sql {only_b}"
