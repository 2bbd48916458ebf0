"""Reading from and writing to relational databases over JDBC.

Extraction from the operational database uses Spark's parallel range read:
the key span is cut into ``partitions`` stripes, one query per stripe, so the
table is read by many tasks at once instead of in a serial page loop, and an
extraction cursor is pushed into every stripe's WHERE clause.  Writes use
batched inserts.  Drivers are not bundled; put the database's JDBC driver on
the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               where: str | None = None, properties: dict | None = None):
    """Lowest and highest ``key`` of a source table, optionally past a cursor.

    The aggregate runs inside the database; only the two values come back.
    """
    cond = f" WHERE {where}" if where else ""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}{cond}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return row["lo"], row["hi"]


def read_range_partitioned(spark: SparkSession, url: str, table: str, key: str,
                           partitions: int, where: str | None = None,
                           fetchsize: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Read a source table in ``partitions`` parallel key stripes.

    ``where`` (for example an extraction cursor ``order_item_id > 42``) is
    pushed into each stripe's query.  Rows outside the bounds read at the
    start still land in the first or last stripe, so the union is the table.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    lo, hi = key_bounds(spark, url, table, key, where, props)
    src = f"(SELECT * FROM {table} WHERE {where}) src" if where else table
    if lo is None:
        return spark.read.jdbc(url, src, properties=props).limit(0)
    return spark.read.jdbc(url, src, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                batchsize: int = 200_000, properties: dict | None = None) -> None:
    """Bulk-insert a DataFrame into a database table with batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    df.write.jdbc(url, table, mode=mode, properties=props)
