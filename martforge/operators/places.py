"""Places of rows in a global order, and slices of a table by offset.

Rows are dealt to tasks by ranges of the order's columns and sorted there; a row's place is
its number within its range plus the rows of all earlier ranges.  No task sees more than its
range, and nothing but one count for each range is gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint_root

# monotonically_increasing_id() holds the task in its upper bits and the row's number in these.
_ROW_BITS = 33


def with_places(rows: DataFrame, order: Sequence) -> DataFrame:
    """The rows with ``place``, their 0-based position when sorted by ``order``.

    End ``order`` with a key, so that equal rows don't all meet in one task.  The sorted rows are
    checkpointed, as their ranges would not be the same if they were dealt out again.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "__id", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("__id", _ROW_BITS)
    sizes = dealt.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__task", F.coalesce(before, F.lit(0)).alias("__start"))
    placed = dealt.withColumn("__task", task).join(F.broadcast(starts), "__task")
    number = F.col("__id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.select(*rows.columns, (F.col("__start") + number).alias("place"))


def slice_rows(rows: DataFrame, order: Sequence, offset: int, limit: int) -> DataFrame:
    """The ``limit`` rows from position ``offset`` of the sorted table, with their ``place``."""
    return with_places(rows, order).filter(F.col("place").between(offset, offset + limit - 1))
