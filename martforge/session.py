"""Spark session settings and the shared work folder.

The library reads its scratch and table root from ``spark.checkpoint.dir``,
which a cluster points at shared storage.  Only when that setting is absent
(a laptop or a test) does it create a folder of its own and register it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "martforge", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC session time and zstd Parquet."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path on it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


_own_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When that is unset, a new folder under /tmp of Hadoop's default file system, which all
    executors of a cluster share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        app = spark.sparkContext.applicationId
        if app not in _own_roots:
            fs, path = _file_system(spark, f"/tmp/martforge-{uuid.uuid4().hex[:12]}")
            _own_roots[app] = fs.makeQualified(path).toString()
        root = _own_roots[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    path = f"{checkpoint_root(spark)}/martforge/{label}-{uuid.uuid4().hex[:12]}"
    fs, hadoop = _file_system(spark, path)
    fs.mkdirs(hadoop)
    return path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows once to the shared work folder and read them from there.

    Later steps then know the table's size, and a lost executor costs one task, not the
    steps before.
    """
    folder = new_work_dir(rows.sparkSession, label)
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
