"""Incremental maintenance: selecting new rows and merging them by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_keys(target: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``target`` whose key does not occur in ``gone``.  NULL keys match NULL keys."""
    gone_keys = gone.select(*[F.col(k).alias(f"_dk_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_dk_{k}"))
        cond = c if cond is None else cond & c
    return target.join(gone_keys, cond, "left_anti")


def upsert_by_key(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key occurs in ``delta`` by all delta rows
    of that key, insert new keys and never delete.  NULL keys match NULL keys."""
    return without_keys(target, delta, list(keys)).unionByName(delta.select(*target.columns))
