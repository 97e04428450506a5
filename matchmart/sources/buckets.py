"""A stored table that a merge rewrites only in part.

Rows are dealt by their key into a fixed number of buckets, each with a folder of
its own.  A version of the table is a list of the folders that hold its buckets,
so a version made by a merge shares every bucket without new rows with the
version before it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.operators.incremental import upsert_by_key, without_keys
from matchmart.sources.versioned import VersionedTable

BUCKET = "_bucket"
#: One row per bucket; the row without a bucket carries the table's schema.
FOLDERS = f"{BUCKET} int, folder string, schema string"


class BucketedTable(VersionedTable):
    """A table at ``root`` in ``buckets`` parts by ``keys``.

    Choose the number of buckets such that one holds a few hundred megabytes.
    It must stay the same for as long as the table exists.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 64):
        super().__init__(spark, root)
        self.keys, self.buckets = list(keys), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame) -> dict[int, str]:
        """Write ``df`` by bucket and return the folder of every bucket that has rows."""
        path = f"{self.root}/rows-{uuid.uuid4().hex}"
        dealt = df.withColumn(BUCKET, self._bucket())
        # gathers each bucket into few files, and splits a bucket that is far larger than the rest
        dealt.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(path)
        found = self.spark.read.schema(dealt.schema).parquet(path).select(BUCKET).distinct().collect()
        return {bucket: f"{path}/{BUCKET}={bucket}" for (bucket,) in found}

    def _list(self, folders: dict[int, str], schema: T.StructType, tag: int | None) -> int:
        path = f"{self.root}/folders-{uuid.uuid4().hex}"
        rows = [(None, None, schema.json()), *((bucket, folder, None) for bucket, folder in sorted(folders.items()))]
        self.spark.createDataFrame(rows, FOLDERS).coalesce(1).write.json(path)
        return self._commit(path, "buckets", tag)

    def _rows(self, folders: Sequence[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def folders(self, before_tag: int | None = None) -> tuple[dict[int, str], T.StructType]:
        """Where the buckets of the newest version are, and its schema."""
        current = self.current(before_tag)
        if current is None:
            raise FileNotFoundError(f"no committed version of {self.root}")
        rows = self.spark.read.schema(FOLDERS).json(current["path"]).collect()
        schema = next(T.StructType.fromJson(json.loads(r.schema)) for r in rows if r.schema)
        return {r[BUCKET]: r.folder for r in rows if r.folder}, schema

    def read(self, before_tag: int | None = None) -> DataFrame:
        folders, schema = self.folders(before_tag)
        return self._rows(list(folders.values()), schema)

    def publish(self, df: DataFrame, partition_by: list[str] | None = None, tag: int | None = None) -> int:
        """Replace the whole table by ``df``."""
        if partition_by:
            raise ValueError("the rows of this table are placed by its keys")
        return self._list(self._write(df), df.schema, tag)

    def merge(self, delta: DataFrame, keys: Sequence[str]) -> int:
        """Replace the rows of all keys in ``delta``, rewriting only the buckets these keys fall into.

        Without new rows the table stays at its version.
        """
        if list(keys) != self.keys:
            raise ValueError(f"this table is merged by {self.keys}, not by {list(keys)}")
        folders, schema = self.folders()
        # equal keys hash alike only in the same type
        new = self._write(delta.select(*(F.col(f.name).cast(f.dataType) for f in schema)))
        if not new:
            return self.current()["version"]
        touched = [bucket for bucket in new if bucket in folders]
        if touched:
            merged = upsert_by_key(self._rows([folders[b] for b in touched], schema),
                                   self._rows([new[b] for b in touched], schema), self.keys)
            new |= self._write(merged)
        return self._list(folders | new, schema, None)

    def remove(self, gone: DataFrame) -> int:
        """Delete the rows of all keys in ``gone``, rewriting only the buckets these keys fall into."""
        folders, schema = self.folders()
        gone = gone.select(*(F.col(k).cast(schema[k].dataType) for k in self.keys))
        touched = [b for (b,) in gone.select(self._bucket()).distinct().collect() if b in folders]
        if not touched:
            return self.current()["version"]
        kept = self._write(without_keys(self._rows([folders[b] for b in touched], schema), gone, self.keys))
        return self._list({b: f for b, f in folders.items() if b not in touched} | kept, schema, None)
