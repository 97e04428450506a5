"""Choosing one partner for each side of many-to-many links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.session import checkpoint_root


def one_to_one(pairs: DataFrame, left: str, right: str, order: list[str]) -> DataFrame:
    """Link every ``left`` and every ``right`` at most once, smallest pairs first.

    The result is that of going through all pairs in ``order``, which must be a
    total order, and taking each whose sides are both still free.  Pairs that come
    first for both of their sides don't depend on any other, so each round takes all
    of these at once and drops the pairs that they block, until none is left.
    """
    checkpoint_root(pairs.sparkSession)
    place = F.struct(*order)
    left_pairs, taken = pairs.checkpoint(), []
    while not left_pairs.isEmpty():
        firsts = left_pairs.select("*", *(F.min(place).over(Window.partitionBy(side)).alias(f"_first_{i}") for i, side in enumerate((left, right))))
        chosen = firsts.where((place == F.col("_first_0")) & (place == F.col("_first_1"))).select(*pairs.columns).checkpoint()
        taken.append(chosen)
        left_pairs = (left_pairs.join(chosen.select(left), left, "left_anti")
                      .join(chosen.select(right), right, "left_anti").checkpoint())
    return reduce(DataFrame.unionByName, taken, left_pairs).select(*pairs.columns)
