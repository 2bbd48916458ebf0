"""Relational building blocks composed from built-in DataFrame operators.

Each helper returns a lazy DataFrame; Catalyst plans the shuffles.  The
helpers are written so that the heavy side is always hash-partitioned on its
own key and aggregated before any join where the semantics allow it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.exprs import col_

_RN = "__rn"


def conform(df: DataFrame, schema, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and cast ``df`` to a target schema (a StructType or DDL string).

    Target columns missing from ``df`` become typed NULLs; extra columns are
    dropped - what an ``INSERT ... SELECT`` into a declared table does.
    """
    from pyspark.sql import types as T
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    src = {v: k for k, v in (renames or {}).items()}
    cols = []
    for f in target.fields:
        name = src.get(f.name, f.name)
        c = F.col(name) if name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under an ordering (a lateral top-1).

    Planned as a shuffle on the key plus a per-partition sort; Spark adds a
    partial group limit before the shuffle, so at most one row per key and
    input partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "_ingested_at",
                   tie: Sequence[str] = ("_batch_id",)) -> DataFrame:
    """Row with the greatest ``ts`` per key (the newest landed version)."""
    return first_per_key(df, keys, [F.col(ts).desc_nulls_last()] + [F.col(t).desc() for t in tie])


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "_ingested_at",
                     tie: Sequence[str] = ("_batch_id",)) -> DataFrame:
    """Row with the smallest ``ts`` per key (the first landed version)."""
    return first_per_key(df, keys, [F.col(ts).asc_nulls_last()] + [F.col(t).asc() for t in tie])


def join_first_match(df: DataFrame, child: DataFrame, key: str, where: Column,
                     order: Sequence[Column], columns: dict[str, str]) -> DataFrame:
    """Left lateral top-1: attach the first qualifying child row per key, else NULLs.

    ``columns`` maps child column -> output name.
    """
    picked = first_per_key(child.filter(where), [key], order)
    picked = picked.select(F.col(key), *[F.col(c).alias(a) for c, a in columns.items()])
    return df.join(picked, key, "left")


def join_effective(df: DataFrame, history: DataFrame, key: str, as_of, start: str,
                   end: str, order: Sequence[Column], columns: dict[str, str]) -> DataFrame:
    """As-of interval join on a fixed date: ``start <= as_of < end`` (NULL end is open).

    The as-of value is a literal, so the interval test is a plain filter on the
    history; the latest start wins per key (ties broken by ``order``).  No range
    join is needed.
    """
    a = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    live = history.filter((F.col(start) <= a) & (F.col(end).isNull() | (F.col(end) > a)))
    return join_first_match(df, live, key, F.lit(True), order, columns)


def date_spine(bounds: DataFrame, lo: str, hi: str, out: str = "full_date") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive; NULL bounds give no rows."""
    days = F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))
    return (bounds.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull())
            .select(F.explode(days).alias(out)))


def running_max_before(batches: DataFrame, order_col: str, value: str | Column,
                       out: str = "cursor_before") -> DataFrame:
    """For each row of a per-batch table, the maximum of ``value`` over strictly earlier rows.

    A two-level scan that never funnels the table through one task: batches
    are grouped by the month of ``order_col``; month maxima are scanned in a
    window over the (calendar-bounded) month table, and each month's batches
    are scanned in a window partitioned by month.  The result is NULL for the
    first batch.  ``value`` may be a struct, which compares field by field.
    """
    v = col_(value)
    b = batches.withColumn("__v", v).withColumn("__m", F.date_trunc("month", F.col(order_col)))
    months = b.groupBy("__m").agg(F.max("__v").alias("__mv"))
    wm = Window.orderBy("__m").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("__m", F.max("__mv").over(wm).alias("__prior_months"))
    wb = Window.partitionBy("__m").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("__prior_in_month", F.max("__v").over(wb))
    b = b.join(months, "__m", "left")
    both = F.greatest(F.col("__prior_months"), F.col("__prior_in_month"))
    return b.withColumn(out, both).drop("__v", "__m", "__prior_months", "__prior_in_month")
