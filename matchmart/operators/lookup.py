"""Joins against small hand-kept lists, broadcast only when their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup (rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def small_enough_to_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it is proven small, else unchanged (shuffle join)."""
    return F.broadcast(df) if small_enough_to_broadcast(df, max_rows) else df


def map_names(df: DataFrame, col: str, mapping: DataFrame, key_col: str, value_col: str,
              out_col: str, broadcast_ok: bool | None = None) -> DataFrame:
    """Add ``out_col``: the mapped value of ``col`` where the list has it, else ``col``.

    Matching is exact (case, spaces and accents count); NULL never matches.
    ``mapping`` must be unique on ``key_col`` so rows are never multiplied.
    """
    lookup = mapping.select(F.col(key_col).alias("_lk"), F.col(value_col).alias("_lv"))
    if broadcast_ok is None:
        broadcast_ok = small_enough_to_broadcast(lookup)
    if broadcast_ok:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, F.col(col) == F.col("_lk"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_lv"), F.col(col))).drop("_lk", "_lv")


def left_join_nonnull_keys(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                           right_columns: list[str]) -> DataFrame:
    """Left equi-join where rows with a NULL key skip the shuffle.

    A NULL key never matches, but a shuffled outer join still sends every
    such row to the one partition that NULL hashes to; with many unlinked
    rows that partition becomes the straggler.  Those rows are instead
    passed straight through with NULL right-hand columns.
    """
    has_keys = F.lit(True)
    for k in left_keys:
        has_keys = has_keys & F.col(k).isNotNull()
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = F.col(lk) == F.col(rk)
        cond = c if cond is None else cond & c
    right_nonnull = right
    for rk in right_keys:
        right_nonnull = right_nonnull.where(F.col(rk).isNotNull())
    matched = left.where(has_keys).join(right_nonnull, cond, "left").select(*left.columns, *right_columns)
    types = dict(right.dtypes)
    passed = left.where(~has_keys).select(*left.columns,
                                         *[F.lit(None).cast(types[c]).alias(c) for c in right_columns])
    return matched.unionByName(passed)
