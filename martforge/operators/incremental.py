"""Incremental loading: upserts, insert-only loads and stored extraction cursors.

A load run takes every landed batch that arrived since the previous run and
applies them as if they had been loaded one at a time in ``_ingested_at``
order, each moving the table's cursor.  The per-batch cursor is computed as a
distributed prefix maximum over batch-level maxima (one row per batch), so a
run over thousands of batches is one Spark job rather than a loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.relational import running_max_before

EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)

CURSOR_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("watermark_type", T.StringType(), False),
    T.StructField("last_id", T.LongType(), True),
    T.StructField("last_timestamp", T.TimestampNTZType(), True),
    T.StructField("last_run_at", T.TimestampNTZType(), True),
])


# --------------------------------------------------------------------------- filters

def after_cursor(ts: str, key: str, cursor_ts, cursor_id) -> Column:
    """Strictly after a (timestamp, id) cursor, in a form Parquet filters can use."""
    t = cursor_ts if isinstance(cursor_ts, Column) else F.lit(cursor_ts).cast("timestamp_ntz")
    i = cursor_id if isinstance(cursor_id, Column) else F.lit(cursor_id).cast("bigint")
    return (F.col(ts) > t) | ((F.col(ts) == t) & (F.col(key) > i))


# --------------------------------------------------------------------------- merges

def latest_versions(rows: DataFrame, keys: Sequence[str],
                    keep_first: Sequence[str] = ("_source_system",), ts: str | None = None) -> DataFrame:
    """One row per key: the version landed last, with ``keep_first`` values of the one landed first.

    With ``ts`` the version with the latest ``ts`` is the last, whenever it landed.

    The result depends only on the set of versions, so loading a batch again, or late,
    changes nothing that a later batch has set.  NULLs of the last version stay NULL.
    """
    landed = F.struct(*([ts] if ts else []), "_ingested_at", "_batch_id")
    rest = [c for c in rows.columns if c not in keys and c not in keep_first]
    merged = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), landed).alias("__last"),
        F.min_by(F.struct(*keep_first), landed).alias("__first"))
    return merged.select(*keys, "__last.*", "__first.*").select(*rows.columns)


def first_and_last_versions(rows: DataFrame, keys: Sequence[str], ts: str | None = None) -> DataFrame:
    """The versions that ``latest_versions`` needs: each key's first and last rows."""
    landed = F.struct(*([ts] if ts else []), "_ingested_at", "_batch_id")
    whole = F.struct(*rows.columns)
    ends = rows.groupBy(*keys).agg(F.min_by(whole, landed).alias("__a"), F.max_by(whole, landed).alias("__b"))
    return ends.select(F.explode(F.array_distinct(F.array("__a", "__b"))).alias("__row")).select("__row.*")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           keep_first: Sequence[str] = ("_source_system",)) -> DataFrame:
    """Merge a batch into a table of one row per key; of each key the row landed last stays.

    ``keep_first`` columns keep the stored value of an existing key, and take the batch's
    earliest value for a new key.  Nothing is deleted.
    """
    both = target.withColumn("__new", F.lit(0)).unionByName(
        batch.select(*target.columns).withColumn("__new", F.lit(1)))
    landed = F.struct("_ingested_at", "_batch_id")
    rest = [c for c in target.columns if c not in keys and c not in keep_first]
    merged = both.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), landed).alias("__last"),
        F.min_by(F.struct(*keep_first), F.struct("__new", "_ingested_at", "_batch_id")).alias("__first"))
    return merged.select(*keys, "__last.*", "__first.*").select(*target.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the batch whose key the table does not hold yet (one per key)."""
    fresh = batch.dropDuplicates(list(keys))
    return fresh.join(target.select(*keys), list(keys), "left_anti")


# --------------------------------------------------------------------------- cursors

def batch_cursors(rows: DataFrame, position: Column, start: Column) -> DataFrame:
    """Cursor in force when each landed batch is loaded.

    ``position`` is a row's place in extraction order (an id, or a struct of
    timestamp and id); the cursor after a batch is the greater of the cursor
    before it and the batch's greatest position, so the cursor before a batch
    is the start cursor or the greatest position of any earlier batch.
    """
    per_batch = rows.groupBy("_batch_id", "_ingested_at").agg(F.max(position).alias("__bmax"))
    scanned = running_max_before(per_batch, "_ingested_at", "__bmax", "__before")
    return scanned.select("_batch_id", F.greatest(F.col("__before"), start).alias("cursor_before"))


# The stored cursor is a literal filter in front of the cursors of the batches, so that Parquet
# statistics skip what earlier runs have read; rows below it never raise a batch's cursor.

def rows_past_cursor_by_id(rows: DataFrame, key: str, cursor_id: int) -> DataFrame:
    """Rows that an id-cursor load reads, batch by batch: id strictly above the cursor in force."""
    rows = rows.filter(F.col(key) > F.lit(cursor_id).cast("bigint"))
    cur = batch_cursors(rows, F.col(key).cast("bigint"), F.lit(cursor_id).cast("bigint"))
    j = rows.join(cur, "_batch_id", "inner")
    return j.filter(F.col(key) > F.col("cursor_before")).select(*rows.columns)


def rows_past_cursor_by_timestamp_id(rows: DataFrame, ts: str, key: str, cursor_ts,
                                     cursor_id: int) -> DataFrame:
    """Rows that a (timestamp, id)-cursor load reads, batch by batch."""
    rows = rows.filter(after_cursor(ts, key, cursor_ts, cursor_id))
    pos = F.struct(F.col(ts).alias("t"), F.col(key).cast("bigint").alias("i"))
    start = F.struct(F.lit(cursor_ts).cast("timestamp_ntz").alias("t"),
                     F.lit(cursor_id).cast("bigint").alias("i"))
    cur = batch_cursors(rows, pos, start)
    j = rows.join(cur, "_batch_id", "inner")
    keep = after_cursor(ts, key, F.col("cursor_before.t"), F.col("cursor_before.i"))
    return j.filter(keep).select(*rows.columns)


def rows_past_cursor_by_timestamp(rows: DataFrame, ts: str, cursor_ts,
                                  overlap: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Rows that a timestamp-only cursor load reads, batch by batch.

    Rows at the cursor are read too, as many rows can share one time and a few of them may
    land later than the rest.  ``overlap`` also reads rows that are older by up to that much;
    the merge keeps each key's latest state, so reading a row again does no harm.
    """
    rows = rows.filter(F.col(ts) >= F.lit(max(cursor_ts - overlap, EPOCH)).cast("timestamp_ntz"))
    cur = batch_cursors(rows, F.col(ts), F.lit(cursor_ts).cast("timestamp_ntz"))
    j = rows.join(cur, "_batch_id", "inner")
    return j.filter(F.col(ts) >= F.col("cursor_before") - F.lit(overlap)).select(*rows.columns)
