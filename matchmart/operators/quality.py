"""Declarative data checks evaluated as Spark aggregations.

A check returns the number of failures; zero means it passes.  All
not-null checks of one relation are folded into a single conditional
aggregate (one scan); each uniqueness check is one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


@dataclass(frozen=True)
class Checks:
    """Checks declared for one relation."""

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: dict[str, Sequence[str]] | None = None
    duplicate_key: str | None = None


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


def not_null_failures(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def accepted_values_failures(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("count")))


def duplicate_key_failures(df: DataFrame, col: str) -> DataFrame:
    """Key values, NULL included, occurring more than once."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def evaluate(relation: str, df: DataFrame, checks: Checks) -> DataFrame:
    """Report rows ``relation, column, check, failures, passed`` for one relation."""
    parts: list[DataFrame] = []
    if checks.not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_nn{i}")
                          for i, c in enumerate(checks.not_null)])
        rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_nn{i}").alias("failures"))
                         for i, c in enumerate(checks.not_null)])
        parts.append(counts.select(F.inline(rows)).select(
            F.lit(relation).alias("relation"), "column", F.lit("not_null").alias("check"), "failures"))
    for c in checks.unique:
        parts.append(unique_failures(df, c).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(relation).alias("relation"), F.lit(c).alias("column"), F.lit("unique").alias("check"),
            "failures"))
    for c, values in (checks.accepted_values or {}).items():
        parts.append(accepted_values_failures(df, c, values).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(relation).alias("relation"), F.lit(c).alias("column"),
            F.lit("accepted_values").alias("check"), "failures"))
    if checks.duplicate_key:
        c = checks.duplicate_key
        parts.append(duplicate_key_failures(df, c).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(relation).alias("relation"), F.lit(c).alias("column"),
            F.lit("duplicate_matches").alias("check"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "column", "check", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


class DataQualityError(RuntimeError):
    """Raised by :func:`assert_passed` when any check has failures."""


def assert_passed(report: DataFrame) -> None:
    """Raise :class:`DataQualityError` listing the failed checks of a report."""
    failed = report.where(~F.col("passed")).select("relation", "column", "check", "failures").collect()
    if failed:
        lines = ", ".join(f"{r.relation}.{r.column} {r.check}: {r.failures}" for r in failed)
        raise DataQualityError(f"{len(failed)} data checks failed: {lines}")
