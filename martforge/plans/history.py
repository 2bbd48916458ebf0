"""The history of order and payment statuses, as periods with a start and an end.

The stored history holds what was observed: which status an id had in which batch.  Periods
are derived when it is read, so a later batch ends the open ones without rewriting anything,
and batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.tables import TableStore

TABLE = "status_history"
SCHEMA = "entity string, id bigint, status string, seen_at timestamp_ntz"

# Landed table -> what it describes, its key and its status column.
ENTITIES = {"shop_orders": ("order", "order_id", "order_status"),
            "payments": ("payment", "payment_id", "payment_status")}


def observed(rows: DataFrame, entity: str, key: str, status: str) -> DataFrame:
    """The statuses that landed rows report; repeated rows count once."""
    return rows.select(F.lit(entity).alias("entity"), F.col(key).cast("long").alias("id"),
                       F.col(status).alias("status"), F.col("_ingested_at").alias("seen_at")).distinct()


def extend_history(store: TableStore, rows: DataFrame) -> int:
    """Add the observations that the stored history lacks; return their number.

    Only stored observations from the batches' own time span are compared.
    """
    with store.audited("silver", TABLE) as counts:
        known = store.read("silver", TABLE)
        new = rows
        if known is not None:
            first, last = rows.agg(F.min("seen_at"), F.max("seen_at")).first()
            known = known.filter(F.col("seen_at").between(first, last)).select(
                F.struct(*[F.col(c).alias(f"known_{c}") for c in known.columns]).alias("known"))
            same = [F.col(c).eqNullSafe(F.col(f"known.known_{c}")) for c in rows.columns]
            new = rows.join(known, same, "left_anti")
        n = store.publish("silver", TABLE, new, append=known is not None)
        counts.update(read=n, written=n)
    return n


def status_periods(history: DataFrame) -> DataFrame:
    """One row per period in which an id kept its status; the last one has no end.

    A version starts a period if its status, as stored, differs from the version before.
    """
    versions = Window.partitionBy("entity", "id").orderBy("seen_at", "status")
    before = F.lag(F.struct("status")).over(versions)
    starts = history.withColumn("before", before).filter(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    return starts.select("entity", "id", "status", F.col("seen_at").alias("valid_from"),
                         F.lead("seen_at").over(versions).alias("valid_to"))
