"""Monitoring and maintenance of the append-only raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.functions import json_long, ntz_literal
from matchmart.operators.nested import parse_payload

FEEDS = ("matches", "teams", "odds")
BRONZE_COLUMNS = ["feed", "batch_id", "competition", "sport", "event_date", "loaded_at", "data"]

_ID = T.StructType([T.StructField("id", T.DecimalType(38, 6))])
_EVENT_ID = T.StructType([T.StructField("event_id", T.StringType())])


def as_bronze(feed: str, df: DataFrame) -> DataFrame:
    """A raw table in the common column layout, tagged with its feed."""
    cols = {c: F.col(c) for c in df.columns}
    return df.select(
        F.lit(feed).alias("feed"),
        cols.get("batch_id", F.lit(None).cast("string")).alias("batch_id"),
        cols.get("competition", F.lit(None).cast("string")).alias("competition"),
        cols.get("sport", F.lit(None).cast("string")).alias("sport"),
        cols.get("event_date", F.lit(None).cast("date")).alias("event_date"),
        cols.get("loaded_at", F.lit(None).cast("timestamp_ntz")).alias("loaded_at"),
        cols.get("data", F.lit(None).cast("string")).alias("data"),
    )


def all_bronze(matches_raw: DataFrame, teams_raw: DataFrame, odds_raw: DataFrame) -> DataFrame:
    return (as_bronze("matches", matches_raw).unionByName(as_bronze("teams", teams_raw))
            .unionByName(as_bronze("odds", odds_raw)))


def bronze_load_watermarks(matches_raw: DataFrame, teams_raw: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Newest load time, newest batch, batch count and row count of each raw table."""
    parts = []
    for feed, df in zip(FEEDS, (matches_raw, teams_raw, odds_raw)):
        parts.append(df.agg(
            F.max("loaded_at").alias("max_loaded_at"),
            F.max("batch_id").alias("max_batch_id"),
            F.count_distinct("batch_id").alias("batches"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(feed).alias("feed"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def batch_load_summary(matches_raw: DataFrame, teams_raw: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Rows, distinct entities and groups per feed and batch."""
    def summarise(feed: str, df: DataFrame, entity, group: str) -> DataFrame:
        return df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"),
            entity.alias("entities"),
            F.count_distinct(group).alias("groups"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        ).select(F.lit(feed).alias("feed"), "*")

    m = matches_raw.withColumn("_id", json_long(parse_payload("data", _ID)["id"]))
    t = teams_raw.withColumn("_id", json_long(parse_payload("data", _ID)["id"]))
    o = odds_raw.withColumn("_id", parse_payload("data", _EVENT_ID)["event_id"])
    return (summarise("matches", m, F.count_distinct("_id"), "competition")
            .unionByName(summarise("teams", t, F.count_distinct("_id", "competition"), "competition"))
            .unionByName(summarise("odds", o, F.count_distinct("_id"), "sport")))


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a whole row, NULLs and column names included.

    Grouping on the fingerprint instead of the row shuffles 32 bytes per
    distinct row instead of the whole JSON payload.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])), 256)


def replayed_batches(matches_raw: DataFrame, teams_raw: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Batches holding rows that were appended more than once."""
    out = None
    for feed, df in zip(FEEDS, (matches_raw, teams_raw, odds_raw)):
        copies = (df.select("batch_id", row_fingerprint(df).alias("_fp"))
                  .groupBy("batch_id", "_fp").agg(F.count(F.lit(1)).alias("_n")))
        part = copies.groupBy("batch_id").agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_n").alias("copies"),
        ).select(F.lit(feed).alias("feed"), "batch_id", "rows", "distinct_rows", "copies")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("copies") > 1)


def compact_replays(df: DataFrame) -> DataFrame:
    """One copy of every distinct row of a raw table (data compared as text).

    Copies share their batch, so a batch's rows are compared in one task, which
    then also writes them to a single file.
    """
    return df.repartition("batch_id").dropDuplicates()


def rows_since(source: DataFrame, watermark, col: str = "loaded_at", inclusive: bool = True) -> DataFrame:
    """Rows at or after (or strictly after) ``watermark``; none when it is NULL.

    The watermark is a literal, so the filter reaches the Parquet scan and
    row groups older than the cut-off are skipped.
    """
    if watermark is None:
        return source.where(F.lit(False))
    bound = ntz_literal(watermark) if isinstance(source.schema[col].dataType, T.TimestampNTZType) \
        else F.lit(watermark).cast(source.schema[col].dataType)
    return source.where(F.col(col) >= bound if inclusive else F.col(col) > bound)


def newest(df: DataFrame, col: str):
    """The largest value of ``col`` as a Python scalar (NULL for no rows)."""
    return df.agg(F.max(col)).first()[0]


def rows_since_watermark(matches_raw: DataFrame, cutoff_batch: str | None = None,
                         inclusive: bool = True) -> DataFrame:
    """Fixture snapshots an incremental build must process.

    The target is the rows of batches before ``cutoff_batch`` (default: the
    newest batch); its watermark is their newest load time.
    """
    if cutoff_batch is None:
        cutoff_batch = newest(matches_raw, "batch_id")
    if cutoff_batch is None:
        return matches_raw.where(F.lit(False))
    watermark = newest(matches_raw.where(F.col("batch_id") < F.lit(cutoff_batch)), "loaded_at")
    return rows_since(matches_raw, watermark, inclusive=inclusive)


def event_row_counts(odds_raw: DataFrame) -> DataFrame:
    """Raw rows per ``event_id`` (NULL a value), combined map-side."""
    ids = odds_raw.select(parse_payload("data", _EVENT_ID)["event_id"].alias("odds_event_id"))
    return ids.groupBy("odds_event_id").agg(F.count(F.lit(1)).alias("rows"))


def most_repeated_events(odds_raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` events with the most raw rows, ranked, with their share of all rows."""
    total = odds_raw.count()
    order = [F.col("rows").desc(), F.col("odds_event_id").asc_nulls_last()]
    ranked = event_row_counts(odds_raw).orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "odds_event_id", "rows",
        (F.col("rows") / F.lit(float(max(total, 1)))).cast("double").alias("share"))


def approx_frequent_events(odds_raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Events holding at least ``min_share`` of all raw rows, with their share.

    Counts are exact: per-event counts combine map-side, so the shuffle
    carries one small row per event and task, and the threshold needs only
    the grand total.
    """
    total = float(max(odds_raw.count(), 1))
    shares = event_row_counts(odds_raw).select(
        "odds_event_id", (F.col("rows") / F.lit(total)).cast("double").alias("approx_share"))
    return shares.where((F.col("approx_share") >= min_share) & F.col("odds_event_id").isNotNull())


def approx_distinct_names_per_competition(matches_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct team spellings per competition, with exact row counts."""
    names = T.StructType([
        T.StructField("homeTeam", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("awayTeam", T.StructType([T.StructField("name", T.StringType())])),
    ])
    m = matches_raw.select("competition", parse_payload("data", names).alias("m"))
    sides = m.select("competition",
                     F.posexplode(F.array("m.homeTeam.name", "m.awayTeam.name")).alias("pos", "name"))
    return sides.groupBy("competition").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("approx_names"),
        F.count_if(F.col("pos") == 0).alias("rows"))


def approx_price_quantiles(price_snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of quoted prices per market.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error
    is at most 1/accuracy of the rows.
    """
    q = F.percentile_approx("odds_price", [0.1, 0.5, 0.9], accuracy)
    out = price_snapshots.where(F.col("odds_price").isNotNull()).groupBy("market_id").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("market_id", "rows", F.col("_q")[0].cast("bigint").alias("p10"),
                      F.col("_q")[1].cast("bigint").alias("p50"), F.col("_q")[2].cast("bigint").alias("p90"))
