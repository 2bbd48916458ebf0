"""Physical layouts and copies of the facts: export, month partitions, clustering, edits.

* ``export_tables`` copies silver tables to an analytical store, keeping the
  target's columns, then verifies row counts and latest timestamps.
* ``store_by_month`` writes a fact split by the month of its time column,
  sorted by (time, id) inside each month, so time-range reads prune months.
* ``compact_clustered`` replaces a stored fact by zstd Parquet files grouped by a
  segment column and sorted for scans.
* ``update_where`` gives the rows of a stored table that meet a condition new
  values and replaces only the months that hold them, all at once.
* ``storage_report`` reports rows and bytes on disk per stored table.
* ``paged_scan`` splits a table into key-ordered pages of a fixed size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.exprs import month_start
from martforge.operators import checks
from martforge.operators.places import with_places
from martforge.operators.relational import conform
from martforge.operators.tables import TableStore

EXPORT_DROP = ("pan", "gstin", "_loaded_at")


# --------------------------------------------------------------------------- export

def export_tables(spark: SparkSession, tables: Sequence[tuple[str, DataFrame, str | None]],
                  sink: str, strict: bool = True, jdbc_properties: dict | None = None
                  ) -> DataFrame:
    """Copy each (name, frame, time column) to the sink without the dropped columns.

    ``sink`` is a folder (one Parquet table per name) or a ``jdbc:`` URL (one
    database table per name, batched inserts).  Timestamps stay
    ``timestamp_ntz``, so their wall-clock values cannot shift on the way.
    After writing, row counts and latest times of source and copy are
    compared; ``strict`` raises on a mismatch.
    """
    from martforge.sources import jdbc
    out, count_pairs, time_pairs = [], [], []
    for name, df, time_col in tables:
        keep = [f for f in df.schema.fields if f.name not in EXPORT_DROP]
        src = conform(df, T.StructType(keep))
        if sink.startswith("jdbc:"):
            jdbc.write_table(src, sink, name, mode="append", properties=jdbc_properties)
            copy = spark.read.jdbc(sink, name, properties=jdbc_properties or {})
        else:
            path = f"{sink}/{name}"
            src.write.mode("errorifexists").parquet(path)
            copy = spark.read.parquet(path)
        count_pairs.append((name, src, copy))
        if time_col:
            time_pairs.append((name, time_col, src, copy))
        out.append(copy.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(copy.columns)).cast("int").alias("column_count")))
    checks.check_row_counts(count_pairs, strict)
    if time_pairs:
        checks.check_max_timestamp(time_pairs, strict)
    u = out[0]
    for o in out[1:]:
        u = u.unionByName(o)
    return u


# --------------------------------------------------------------------------- month partitions

def store_by_month(df: DataFrame, path: str, time_col: str, id_col: str) -> None:
    """Write a fact with one folder per month of ``time_col``, sorted by (time, id) within it.

    Rows are range-partitioned on (month, time, id) so each task writes a
    contiguous slice of one or a few months, rather than every task writing a
    file into every month.
    """
    m = df.withColumn("month", month_start(time_col))
    (m.repartitionByRange("month", time_col, id_col)
     .sortWithinPartitions("month", time_col, id_col)
     .write.mode("errorifexists").partitionBy("month").parquet(path))


def month_counts(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Rows stored in each month partition of a month-partitioned fact."""
    df = spark.read.parquet(path)
    return (df.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.col("month").cast("date"), "rows"))


# --------------------------------------------------------------------------- clustering

def compact_clustered(store: TableStore, layer: str, table: str, segment: str, order: Sequence,
                      month: str | None = None) -> int:
    """Replace a stored table by the same rows grouped by ``segment`` and sorted by ``order`` in each group.

    Range partitioning on (segment, order) keeps each segment's rows together
    and sorted, so Parquet row-group statistics prune well on both columns.
    A table stored by ``month`` stays so, and is clustered within each month.  Readers see the
    old files until the new ones are complete.  Returns the rows written.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in [*([month] if month else []), segment, *order]]
    return store.rebuild(layer, table, lambda: store.read(layer, table), range_by=cols,
                         sort_within=cols, partition_by=[month] if month else None, compression="zstd")


def lookup_copy(df: DataFrame, path: str, key: str, files_hint: int | None = None) -> int:
    """Write a copy sorted by ``key`` with a Parquet bloom filter on it, for point lookups.

    Range partitioning makes each file cover a narrow key range, so min/max
    statistics skip most files and row groups for an equality filter; the
    bloom filter skips the remaining row groups that do not hold the key.
    Returns the rows written.
    """
    out = df.repartitionByRange(files_hint, key) if files_hint else df.repartitionByRange(key)
    (out.sortWithinPartitions(key).write.mode("errorifexists")
     .option("compression", "zstd")
     .option(f"parquet.bloom.filter.enabled#{key}", "true")
     .parquet(path))
    return df.sparkSession.read.parquet(path).count()


def lookup_lines(spark: SparkSession, path: str, key: str, value) -> DataFrame:
    """Rows of a lookup copy with ``key == value``; the filter is pushed into the Parquet scan."""
    return spark.read.parquet(path).filter(F.col(key) == F.lit(value))


# --------------------------------------------------------------------------- edits

def update_where(store: TableStore, layer: str, table: str, condition: Column, values: dict[str, Column],
                 month: str, time: str, key: str) -> list[dt.date | None]:
    """Give the rows that meet ``condition`` new ``values`` in a table stored by month; return the months rewritten.

    ``values`` maps columns to expressions over the row as it was.  Rows for which the condition
    is null, or whose values stay the same, don't count as changed.  Only months with changed
    rows are read in full and written again, as one replacement segment: readers see all of
    the change or none of it, and a failure leaves the table as it was.  ``month`` is the
    partition column, the month of ``time``; a row whose time changes moves to its new month.
    """
    with store.audited(layer, table) as counts:
        rows = store.read(layer, table)
        new = {c: value.cast(rows.schema[c].dataType) for c, value in values.items()}
        differs = reduce(or_, [~value.eqNullSafe(F.col(c)) for c, value in new.items()])
        changed = F.coalesce(condition, F.lit(False)) & differs
        months = F.array(F.col(month), month_start(new.get(time, F.col(time))))
        touched = [r[0] for r in rows.filter(changed).select(F.explode(months)).distinct().collect()]
        if touched:
            held = F.col(month).isin([m for m in touched if m is not None])
            held = held | F.col(month).isNull() if None in touched else held
            edited = rows.filter(held).select(
                *[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in rows.columns])
            order = [month, time, key]
            n = store.publish(layer, table, edited.withColumn(month, month_start(time)), partition_by=[month],
                              range_by=order, sort_within=order,
                              replaces=[f"{month}={m or '__HIVE_DEFAULT_PARTITION__'}" for m in touched])
            counts.update(read=n, written=n)
    return touched


# --------------------------------------------------------------------------- sizes

def storage_report(spark: SparkSession, tables: Sequence[tuple[str, str | list[str]]]) -> DataFrame:
    """Rows and bytes on disk of each (name, path or paths) table, stacked into one result."""
    out = []
    for name, path in tables:
        df = spark.read.parquet(*([path] if isinstance(path, str) else path))
        files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        rows = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                            "rows")
        size = files.agg(F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("bytes"))
        out.append(rows.unionByName(size.select(F.lit(name).alias("table_name"),
                                                F.lit(None).cast("bigint").alias("rows"),
                                                "bytes"), allowMissingColumns=True))
    u = out[0]
    for o in out[1:]:
        u = u.unionByName(o)
    return u.groupBy("table_name").agg(F.max("rows").alias("rows"), F.max("bytes").alias("bytes"))


# --------------------------------------------------------------------------- paging

def paged_scan(df: DataFrame, key: str, page_size: int = 10_000) -> DataFrame:
    """Pages of ``page_size`` consecutive keys in key order: page, first and last key, rows."""
    placed = with_places(df.select(key), [key])
    pages = placed.groupBy((F.col("place") / page_size).cast("int").alias("page")).agg(
        F.min(key).alias(f"first_{key}"), F.max(key).alias(f"last_{key}"),
        F.count(F.lit(1)).cast("int").alias("rows"))
    return pages.orderBy("page")
