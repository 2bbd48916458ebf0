"""Reading the landed extracts of the operational store.

Each landed table is one Parquet dataset under a root folder.  Readers name
their columns so that Spark prunes the scan to them; filters written on the
returned DataFrame are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.schemas import LANDED_SCHEMAS

# Landing columns carried by every landed table except the two lookups.
LANDING_COLUMNS = ("_ingested_at", "_source_system", "_batch_id")


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read the listed columns of a whole landed table (all columns when None).

    Known tables are read with their declared schema; others are inferred.
    """
    ddl = LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
