"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from matchmart.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query that starts meanwhile, once it has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and read
    only the columns they need.  What Spark has shuffled for ``df`` is not
    needed any more and leaves the disks as soon as the table is written.
    """
    path = new_work_dir(df.sparkSession, purpose)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Texts that a task turns into Python objects at once.
PART_ROWS = 500


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    Spark hands over thousands of texts at a time.  Taken in parts, only a few
    of them are in memory as Python objects next to what is made of them.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


T = TypeVar("T")


def worker_copy(memory: Broadcast[dict], make: Callable[[], T]) -> T:
    """The object that ``make`` returns, made once in each Python worker.

    ``memory`` is a broadcast empty dict.  A worker keeps its own copy of it
    between tasks, so what one task has loaded or looked up serves the next.
    """
    if "it" not in memory.value:
        memory.value["it"] = make()
    return memory.value["it"]
