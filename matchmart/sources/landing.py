"""Landed NDJSON envelope files: validation, parsing and loading into the raw tables.

The landed files are presented as one row per line (``file_name``,
``line_no``, ``line``, ``landed_at``), which is what ``spark.read.text``
with the file name attached gives for a folder of NDJSON files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Envelope fields per feed; the payload key holds the record as raw JSON text.
ENVELOPES = {
    "matches": T.StructType([T.StructField("competition", T.StringType()), T.StructField("batch_id", T.StringType()),
                             T.StructField("source", T.StringType()), T.StructField("match", T.StringType())]),
    "teams": T.StructType([T.StructField("competition", T.StringType()), T.StructField("batch_id", T.StringType()),
                           T.StructField("source", T.StringType()), T.StructField("team", T.StringType())]),
    "odds": T.StructType([T.StructField("sport", T.StringType()), T.StructField("event_date", T.StringType()),
                          T.StructField("batch_id", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("event", T.StringType())]),
}
PAYLOAD_KEY = {"matches": "match", "teams": "team", "odds": "event"}

LOADED_COLUMNS = ["feed", "file_name", "line_no", "batch_id", "competition", "sport", "event_date",
                  "loaded_at", "data"]

RAW_TABLE_OF_FEED = {"matches": "matches_raw", "teams": "teams_raw", "odds": "odds_raw"}
RAW_COLUMNS = {
    "matches": ["batch_id", "competition", "loaded_at", "data"],
    "teams": ["batch_id", "competition", "loaded_at", "data"],
    "odds": ["batch_id", "sport", "event_date", "loaded_at", "data"],
}


def feed_of(file_name) -> F.Column:
    """The feed folder of a landed file: ``landing/<feed>/...`` or ``feed=<feed>/...``."""
    return F.regexp_extract(file_name, r"^(?:.*/)?(?:landing/|feed=)([^/]+)/", 1)


def batch_of(file_name) -> F.Column:
    """The batch id in a landed file's name: ``<feed>_<batch_id>[_retry].json``."""
    return F.regexp_extract(file_name, r"_(\d{8}_\d{6})(?:_retry)?\.json$", 1)


def non_blank(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines.where(~F.col("line").rlike(r"^\s*$"))


def is_json_object(line: str) -> Column:
    """Whether a line is exactly one JSON object.

    Parsers stop after the first value, so the line must also hold as the only
    element of an array and as the value of a field.
    """
    text = F.col(line)
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")) == 1
    nested = F.try_parse_json(F.concat(F.lit('{"l":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(alone & nested & F.json_object_keys(text).isNotNull(), F.lit(False))


def file_status(lines: DataFrame) -> DataFrame:
    """Per landed file: records (non-blank lines) and malformed lines (not a JSON object)."""
    blank = F.col("line").rlike(r"^\s*$")
    return lines.groupBy("file_name").agg(
        F.count_if(~blank).alias("records"),
        F.count_if(~blank & ~is_json_object("line")).alias("malformed_lines"),
        F.max("landed_at").alias("landed_at"),
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files holding at least one line that is not a JSON object; none of their lines load."""
    return file_status(lines).where(F.col("malformed_lines") > 0)


def parse_envelopes(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """One row per envelope of every file without a malformed line.

    ``rejected`` names those files if they are known already.

    Each feed's envelope is parsed with its declared schema; the payload is
    kept as JSON text and the envelope's ``source`` is dropped.  Envelopes
    are parsed leniently because a rejected file's malformed line may be
    parsed before the rejection filter applies (Spark is free to reorder
    them); every loaded line has already been checked to be a JSON object.
    """
    body = non_blank(lines).withColumn("feed", feed_of(F.col("file_name")))
    rejected = rejected_files(lines) if rejected is None else rejected
    good = body.join(rejected.select("file_name"), "file_name", "left_anti")
    parts = []
    for feed, schema in ENVELOPES.items():
        env = good.where(F.col("feed") == feed).withColumn("e", F.from_json("line", schema))
        has = {f.name for f in schema.fields}
        parts.append(env.select(
            "feed", "file_name", "line_no",
            F.col("e.batch_id").alias("batch_id"),
            (F.col("e.competition") if "competition" in has else F.lit(None).cast("string")).alias("competition"),
            (F.col("e.sport") if "sport" in has else F.lit(None).cast("string")).alias("sport"),
            (F.col("e.event_date").cast("date") if "event_date" in has else F.lit(None).cast("date"))
            .alias("event_date"),
            F.col("landed_at").alias("loaded_at"),
            F.col(f"e.{PAYLOAD_KEY[feed]}").alias("data"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_raw(envelopes: DataFrame, raw_dir: str, feeds=("matches", "teams", "odds")) -> dict[str, int]:
    """Append parsed envelopes to the raw tables under ``raw_dir``, partitioned by batch.

    Feeds without records are skipped, so no empty batch folders appear.
    Returns the number of rows appended per raw table.
    """
    counts = {r.feed: r["count"] for r in envelopes.groupBy("feed").count().collect()}
    appended = {}
    for feed in feeds:
        if not counts.get(feed):
            continue
        table = RAW_TABLE_OF_FEED[feed]
        (envelopes.where(F.col("feed") == feed).select(*RAW_COLUMNS[feed])
         .write.mode("append").partitionBy("batch_id").parquet(f"{raw_dir.rstrip('/')}/{table}"))
        appended[table] = counts[feed]
    return appended
