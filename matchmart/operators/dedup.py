"""Keeping the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_at") -> DataFrame:
    """One row per key: the whole row with the largest ``order_col``.

    NULL keys form one group.  Ties on ``order_col`` go to the largest
    ``batch_id``, then to the largest remaining columns in order (NULL
    smallest), so rebuilds are reproducible.  Written as a ``max``
    aggregate rather than a ranked window so Spark combines rows map-side
    before the shuffle: a key that owns a large share of the input (a
    listing polled many times) is reduced in every input task instead of
    being sorted whole in one task.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    ties = (["batch_id"] if "batch_id" in values and order_col != "batch_id" else [])
    ranking = [order_col] + ties + [c for c in values if c not in ties and c != order_col]
    newest = F.max(F.struct(*[F.col(c) for c in ranking]))
    return (df.groupBy(*keys)
            .agg(newest.alias("_row"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in values])
            .select(*df.columns))
