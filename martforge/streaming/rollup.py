"""The day x channel revenue rollup, maintained three ways.

The rollup holds mergeable partial sums (``net_revenue``, ``units``,
``lines``) of valid order lines per (day, channel).  It may hold several
partial rows per key; readers merge them with a sum.

* ``backfill`` + ``append``: one backfill over the lines present at start, then
  one block of partials per inserted block of lines.  Status changes after
  insertion are not seen; a reload of the fact needs ``refresh`` instead.
* ``refresh``: recompute the whole days inside ``[start, end)`` from the
  current lines, keep other days, and replace the rollup atomically; groups
  that no longer have valid lines disappear.
* ``stream``: Structured Streaming over the line fact's files with
  ``foreachBatch``; each micro-batch's partials are written under its batch id
  with overwrite, so a retried batch replaces its partials instead of adding
  to them, and the checkpoint resumes after the last committed batch.  No
  event-time watermark is used: lines for old days always count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.exprs import is_valid_order, month_start
from martforge.operators.tables import TableStore

LAYER = "gold"
TABLE = "daily_channel_revenue"
ROLLUP_COLUMNS = ("day", "channel", "net_revenue", "units", "lines")


def partials(lines: DataFrame) -> DataFrame:
    """Partial sums of valid lines per (day, channel)."""
    v = lines.filter(is_valid_order("order_status")).withColumn("day", F.to_date("order_datetime"))
    return v.groupBy("day", "channel").agg(
        F.sum("line_total").cast("decimal(38,6)").alias("net_revenue"),
        F.sum("qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"))


def merge(summary: DataFrame) -> DataFrame:
    """One row per (day, channel): partial rows summed."""
    return summary.groupBy("day", "channel").agg(
        F.sum("net_revenue").cast("decimal(38,6)").alias("net_revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"))


def daily_channel_from_rollup(summary: DataFrame) -> DataFrame:
    """The daily channel revenue report answered from the rollup."""
    return merge(summary).orderBy("day", "channel")


def monthly_units_from_rollup(summary: DataFrame) -> DataFrame:
    """The monthly units report answered from the rollup, summing days to months."""
    out = summary.withColumn("month", month_start("day")).groupBy("month").agg(
        F.sum("net_revenue").cast("decimal(38,6)").alias("net_revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"))
    return out.orderBy("month")


# --------------------------------------------------------------------------- batch maintenance

def backfill(store: TableStore, lines: DataFrame) -> int:
    """Replace the rollup with the partials of every line present now."""
    return store.rebuild(LAYER, TABLE, lambda: partials(lines))


def append(store: TableStore, new_lines: DataFrame) -> int:
    """Add one block of partials for lines newly inserted into the fact."""
    if not store.exists(LAYER, TABLE):
        raise RuntimeError("the rollup needs one backfill before the first append")
    with store.audited(LAYER, TABLE) as counts:
        n = store.publish(LAYER, TABLE, partials(new_lines), append=True)
        counts.update(read=n, written=n)
    return n


def read(store: TableStore) -> DataFrame:
    """The rollup's stored partial rows."""
    return store.read(LAYER, TABLE)


def refresh_frame(summary: DataFrame, lines: DataFrame, start=None, end=None) -> DataFrame:
    """The rollup after recomputing whole days within ``[start, end)`` from current lines.

    A day is inside when its midnight is at or after ``start`` and the next
    midnight is at or before ``end``; NULL bounds are open.
    """
    day_start = F.col("day").cast("timestamp_ntz")
    inside = F.lit(True)
    if start is not None:
        inside = inside & (day_start >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        inside = inside & (day_start + F.expr("INTERVAL 1 DAY") <= F.lit(end).cast("timestamp_ntz"))
    kept = merge(summary).filter(~inside)
    fresh = partials(lines).filter(inside)
    return kept.unionByName(fresh)


def refresh(store: TableStore, lines: DataFrame, start=None, end=None) -> int:
    """Recompute the rollup for a time range and replace it atomically."""
    current = store.read(LAYER, TABLE)
    if current is None:
        current = partials(lines).limit(0)
    return store.rebuild(LAYER, TABLE, lambda: refresh_frame(current, lines, start, end))


# --------------------------------------------------------------------------- streaming

def stream(spark: SparkSession, fact_dir: str, out_dir: str, checkpoint: str,
           schema=None, max_files_per_trigger: int = 1000) -> None:
    """Absorb every line file under ``fact_dir`` not yet processed, then stop.

    Runs with ``trigger(availableNow=True)``: each call processes what has
    arrived since the checkpoint and returns, so it can be scheduled like a
    batch job while keeping exactly-once progress.  ``max_files_per_trigger``
    bounds each micro-batch, so a large backlog is absorbed in several
    bounded batches rather than one.
    """
    if schema is None:
        schema = spark.read.parquet(fact_dir).schema
    src = (spark.readStream.schema(schema)
           .option("maxFilesPerTrigger", max_files_per_trigger).parquet(fact_dir))

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, overwritten on retry: partials replace, never add.
        partials(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    q = (src.writeStream.foreachBatch(write_partials)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The partial rows written by ``stream``."""
    return spark.read.parquet(out_dir).select(*ROLLUP_COLUMNS)


def midpoint(df: DataFrame, col: str):
    """The instant halfway between the earliest and latest value of a timestamp column."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return None
    return lo + (hi - lo) / 2 if isinstance(lo, dt.datetime) else lo
