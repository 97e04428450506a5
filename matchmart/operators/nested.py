"""Parsing JSON payloads and flattening the odds market tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart import schemas
from matchmart.functions import json_long

#: Parse mode for payloads: a malformed or uncastable value fails the job.
STRICT = {"mode": "FAILFAST"}


def parse_payload(col: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text against a declared schema; absent or null paths give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, STRICT)


def json_timestamp(c: Column) -> Column:
    """ISO-8601 text (with an optional 'Z') as a UTC wall-clock timestamp."""
    return c.cast("timestamp_ntz")


def explode_present(df: DataFrame, col: Column | str, *aliases: str, keep: list | tuple = ()) -> DataFrame:
    """``keep`` columns plus one row per element of an array (or entry of a map).

    Like ``explode``, an empty or NULL collection gives no rows.  It is
    written as ``posexplode_outer`` plus a filter on the position so that
    Spark does not derive a ``size(...) > 0`` filter from the generator and
    push it below the payload parse, which would parse every payload twice.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = df.select(*keep, F.posexplode_outer(c).alias("_pos", *aliases))
    return out.where(F.col("_pos").isNotNull()).drop("_pos")


def flatten_prices(odds_raw: DataFrame, keep: tuple[str, ...] = ("batch_id", "loaded_at")) -> DataFrame:
    """One row per sportsbook price entry of every raw odds row.

    Walks markets -> participants -> lines -> the prices object; an empty or
    absent list or object drops that branch (``explode``, not
    ``explode_outer``).  Only the scalars needed downstream are carried
    between levels, so the payload is dropped after parsing.
    """
    keep = list(keep)
    e = odds_raw.select(*keep, parse_payload("data", schemas.ODDS_PAYLOAD).alias("e"))
    m = explode_present(e, "e.markets", "m", keep=keep + [
        F.col("e.event_id").alias("odds_event_id"),
        F.col("e.event_date").alias("_event_date"),
        F.col("e.score.event_status").alias("event_status")])
    head = keep + ["odds_event_id", "_event_date", "event_status"]
    p = explode_present(m, "m.participants", "p", keep=head + [
        json_long("m.market_id").alias("market_id"),
        F.col("m.name").alias("market_name"),
        F.col("m.market_description").alias("market_description")])
    head += ["market_id", "market_name", "market_description"]
    ln = explode_present(p, "p.lines", "l", keep=head + [
        json_long("p.id").alias("participant_id"),
        F.col("p.name").alias("participant_name_raw"),
        F.col("p.type").alias("participant_type")])
    head += ["participant_id", "participant_name_raw", "participant_type"]
    pr = explode_present(ln, "l.prices", "book", "v", keep=head + [
        F.col("l.id").alias("line_id"),
        F.col("l.value").alias("line_value")])
    return pr.select(
        *keep,
        "odds_event_id",
        json_timestamp(F.col("_event_date")).alias("event_at_utc"),
        "event_status", "market_id", "market_name", "market_description",
        "participant_id", "participant_name_raw", "participant_type", "line_id", "line_value",
        F.col("book").cast("bigint").alias("sportsbook_id"),
        F.col("v.id").alias("price_id"),
        json_long("v.price").alias("odds_price"),
        json_long("v.price_delta").alias("price_delta"),
        F.col("v.is_main_line").alias("is_main_line"),
        json_timestamp(F.col("v.updated_at")).alias("odds_updated_at"),
        json_timestamp(F.col("v.closed_at")).alias("odds_closed_at"),
    )
