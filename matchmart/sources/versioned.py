"""A table folder whose versions are published atomically.

Each version's rows are written to their own sub-folder first; the version
becomes visible only when a one-row record naming it is committed to the
table's version log.  Readers resolve the newest logged version, so they
never see a partly written table, and a failed writer leaves the current
version untouched.  Everything is written with Spark's own writers, so the
folder may live on any file system the cluster can reach.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.operators.incremental import upsert_by_key

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("tag", T.LongType()),
])


class VersionedTable:
    """A table at ``root`` with an append-only version log under ``root/_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_dir)
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self, before_tag: int | None = None) -> dict | None:
        """The newest committed version record (only those tagged below
        ``before_tag`` if given), or None if there is none."""
        log = self._log()
        if log is None:
            return None
        if before_tag is not None:
            log = log.where(F.col("tag") < before_tag)
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, before_tag: int | None = None) -> DataFrame:
        """The newest committed version (tagged below ``before_tag`` if given)."""
        cur = self.current(before_tag)
        if cur is None:
            raise FileNotFoundError(f"no committed version of {self.root}")
        return self.spark.read.format(cur["format"]).load(cur["path"])

    def _commit(self, path: str, fmt: str, tag: int | None = None) -> int:
        cur = self.current()
        version = 1 if cur is None else cur["version"] + 1
        record = self.spark.createDataFrame(
            [(version, path, fmt, datetime.now(timezone.utc).isoformat(), tag)], _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log_dir)
        return version

    def register(self, path: str, fmt: str = "parquet") -> int:
        """Adopt existing data at ``path`` as the next version without copying it."""
        return self._commit(path, fmt)

    def publish(self, df: DataFrame, partition_by: list[str] | None = None, tag: int | None = None) -> int:
        """Write ``df`` as a new version and make it current in one step.

        ``tag`` labels the version (a streaming micro-batch id), so a
        replayed micro-batch can read the state its first attempt started from.
        """
        path = f"{self.root}/v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self._commit(path, "parquet", tag)

    def merge(self, delta: DataFrame, keys: Sequence[str]) -> int:
        """Publish the table with the rows of all keys in ``delta`` replaced by those of ``delta``."""
        return self.publish(upsert_by_key(self.read(), delta, keys))


def table_path(root: str, name: str) -> str:
    return os.path.join(root.rstrip("/"), name)
