"""A small single-writer table store on a shared file system, with an audit log.

A table is a folder of immutable segments.  Publishing writes a new segment
folder with Spark's committer, which writes ``_SUCCESS`` last.  A *base*
segment replaces everything before it; an *append* segment adds rows to the
table; a *replacement* segment takes the place of some partitions, such as a
few months, all at once.  Readers take the latest committed base and what
was committed after it.  A failed or interrupted write leaves no ``_SUCCESS`` and is
ignored, so the previous contents survive - the all-or-nothing replacement
the warehouse needs, without overwriting a path a job is still reading, and
insert-only loads add a segment instead of rewriting the table.

The audit log appends one event row per state change (RUNNING, SUCCESS,
FAILED) of each table load; the latest event per attempt is the run's status.
File-system access goes through Hadoop's ``FileSystem`` so the same code runs
on local disks, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import re
import traceback
import uuid
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{10})-([bar])-")
# Folder of a replacement segment that names the partitions it replaces, emptied ones too.
_REPLACED = "_replaced"

AUDIT_SCHEMA = T.StructType([
    T.StructField("log_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("attempt", T.StringType(), False),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("finished_at", T.TimestampNTZType(), True),
    T.StructField("rows_extracted", T.LongType(), True),
    T.StructField("rows_upserted", T.LongType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("event_seq", T.IntegerType(), False),
])

MAX_ERROR_CHARS = 2000


class _Fs:
    """Thin access to Hadoop's FileSystem for listing and marker checks."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def make_dir(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)


class TableStore:
    """Versioned tables under ``root/<layer>/<table>/`` plus the audit log.

    ``run_id`` identifies the run; versions written by the run carry it in
    their folder name.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:16]
        self.fs = _Fs(spark, self.root)

    # ------------------------------------------------------------------ tables

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _committed_versions(self, layer: str, table: str) -> list[str]:
        base = self.table_dir(layer, table)
        names = [n for n in self.fs.list_dirs(base) if _VERSION.match(n)]
        done = [n for n in names if self.fs.exists(f"{base}/{n}/_SUCCESS")]
        return sorted(done)

    def _live_segments(self, layer: str, table: str) -> list[tuple[str, list[str] | None]]:
        """Segments from the latest base on, each with its live partition folders (None: the whole segment)."""
        versions = self._committed_versions(layer, table)
        kinds = [_VERSION.match(n).group(2) for n in versions]
        start = len(kinds) - 1 - kinds[::-1].index("b") if "b" in kinds else 0
        base = self.table_dir(layer, table)
        if "r" not in kinds[start:]:
            return [(f"{base}/{n}", None) for n in versions[start:]]
        live, replaced = [], set()
        for name, kind in reversed(list(zip(versions[start:], kinds[start:], strict=True))):
            folders = [f for f in self.fs.list_dirs(f"{base}/{name}") if "=" in f]
            live.append((f"{base}/{name}", sorted(set(folders) - replaced)))
            if kind == "r":
                replaced.update(self.fs.list_dirs(f"{base}/{name}/{_REPLACED}"))
        return live[::-1]

    def current_paths(self, layer: str, table: str) -> list[str]:
        """Folders making up the table now: whole segments, or partitions where some were replaced."""
        return [p for path, folders in self._live_segments(layer, table)
                for p in ([path] if folders is None else [f"{path}/{f}" for f in folders])]

    def exists(self, layer: str, table: str) -> bool:
        return bool(self._committed_versions(layer, table))

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The table's current rows, or an empty frame of ``schema`` (None if no schema)."""
        segments = self._live_segments(layer, table)
        if not segments:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if segments[0][1] is None:
            return reader.parquet(*[path for path, _ in segments])
        # Each segment is read on its own, as its partitions lie under its own folder.
        first = self.spark.read.parquet(segments[0][0])
        parts = [reader.option("basePath", path).parquet(*[f"{path}/{f}" for f in folders])
                 for path, folders in segments if folders] or [first.limit(0)]
        parts = [part.select(*[F.col(f.name).cast(f.dataType) for f in first.schema.fields]) for part in parts]
        return reduce(DataFrame.unionByName, parts)

    def publish(self, layer: str, table: str, df: DataFrame,
                partition_by: Sequence[str] | None = None,
                sort_within: Sequence | None = None,
                range_by: Sequence | None = None, balance_by: Sequence[str] | None = None,
                append: bool = False,
                replaces: Sequence[str] | None = None, compression: str = "snappy") -> int:
        """Write ``df`` as the table's next segment and return its row count.

        ``append`` adds the rows to the table and never touches stored ones; otherwise
        they replace it.  ``replaces`` names the partition folders (``month=2025-03-01``) that
        the rows replace, and leaves the others as they are.  ``range_by`` deals rows to tasks by ranges of those columns, so
        a partition with most of the rows is written by many tasks.  ``balance_by`` keeps equal
        values of those columns together instead, but where they are many; unlike ranges, whose
        bounds must be found first, it computes ``df`` once.  The count is observed during the write.
        """
        base = self.table_dir(layer, table)
        existing = [n for n in self.fs.list_dirs(base) if _VERSION.match(n)]
        seq = 1 + max([int(_VERSION.match(n).group(1)) for n in existing] or [0])
        kind = "r" if replaces is not None else "a" if append else "b"
        path = f"{base}/v{seq:010d}-{kind}-{self.run_id}-{uuid.uuid4().hex[:6]}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        out = df.repartitionByRange(*range_by) if range_by else df
        if balance_by:
            out = out.hint("rebalance", *[F.col(c) for c in balance_by])
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        # Counted after the ranges are dealt, as finding their bounds reads the rows once more.
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        for name in replaces or ():
            self.fs.make_dir(f"{path}/{_REPLACED}/{name}")
        mode = "append" if replaces is not None else "errorifexists"
        w = out.write.mode(mode).option("compression", compression)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return int(obs.get.get("rows", 0))

    def compact(self, layer: str, table: str,
                merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, **publish_args) -> int:
        """Rewrite the table's live segments as one new base segment; return its rows, or -1 for one segment.

        Reads then touch one segment instead of many small appends.  Only an explicit
        call compacts.  ``merge`` may drop rows that readers no longer need.  The
        superseded folders stay on disk; readers no longer list them.
        """
        if len(self._live_segments(layer, table)) <= 1:
            return -1
        return self.publish(layer, table, merge(self.read(layer, table)), **publish_args)

    def discard(self, layer: str, table: str) -> None:
        """Delete the segments of a table that this run has written, such as staged rows."""
        base = self.table_dir(layer, table)
        for name in self.fs.list_dirs(base):
            if _VERSION.match(name) and f"-{self.run_id}-" in name:
                self.fs.delete(f"{base}/{name}")

    # ------------------------------------------------------------------ audit log

    def _append_event(self, row: dict) -> None:
        df = self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1)
        self.publish("_control", "etl_log", df, append=True)

    def audit_events(self) -> DataFrame:
        """Every audit event, each appended as a small segment."""
        return self.read("_control", "etl_log", AUDIT_SCHEMA)

    def audit_log(self) -> DataFrame:
        """One row per load attempt: its latest event."""
        w = Window.partitionBy("attempt").orderBy(F.col("event_seq").desc())
        ev = self.audit_events()
        return (ev.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
                .drop("__rn", "event_seq"))

    @contextmanager
    def audited(self, layer: str, table: str, only_failures: bool = False):
        """Record RUNNING, then SUCCESS with the counts set on the yielded dict, or FAILED.

        A failure is logged with its message cut to 2,000 characters and re-raised.
        With ``only_failures`` a block that succeeds leaves no record, for steps before or
        after a load that are no loads themselves.
        """
        attempt = uuid.uuid4().hex
        started = dt.datetime.now().replace(microsecond=0)
        base = dict(table_name=table, layer=layer, run_id=self.run_id, attempt=attempt,
                    started_at=started)
        if not only_failures:
            self._append_event(dict(base, log_id=uuid.uuid4().hex, finished_at=None,
                                    rows_extracted=None, rows_upserted=None, status="RUNNING",
                                    error_message=None, event_seq=1))
        counts: dict = {}
        try:
            yield counts
        except Exception as exc:
            msg = "".join(traceback.format_exception_only(type(exc), exc))[:MAX_ERROR_CHARS]
            self._append_event(dict(base, log_id=uuid.uuid4().hex,
                                    finished_at=dt.datetime.now().replace(microsecond=0),
                                    rows_extracted=counts.get("read"),
                                    rows_upserted=counts.get("written"), status="FAILED",
                                    error_message=msg, event_seq=2))
            raise
        if only_failures:
            return
        self._append_event(dict(base, log_id=uuid.uuid4().hex,
                                finished_at=dt.datetime.now().replace(microsecond=0),
                                rows_extracted=counts.get("read"),
                                rows_upserted=counts.get("written"), status="SUCCESS",
                                error_message=None, event_seq=2))

    def rebuild(self, layer: str, table: str, build: Callable[[], DataFrame],
                **publish_args) -> int:
        """Replace a table with a query result under an audit record; return its row count."""
        with self.audited(layer, table) as counts:
            n = self.publish(layer, table, build(), **publish_args)
            counts["read"] = n
            counts["written"] = n
        return n
