"""NDJSON envelope files: export of the raw tables, and folders of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTBALL_SOURCE = "football_api"
ODDS_SOURCE = "odds_api"
#: How a folder name gives the time at which its file landed.
LANDED_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"


def _with_payload(head: F.Column, key: str) -> F.Column:
    """Splice the raw JSON payload into the JSON object ``head`` as ``key``.

    The payload text is embedded as-is, so it stays a JSON value (not a
    quoted string), byte for byte, with non-ASCII characters unescaped.
    """
    payload = F.coalesce(F.col("data"), F.lit("null"))
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(f',"{key}":'), payload, F.lit("}"))


def odds_envelopes(events: DataFrame) -> DataFrame:
    """``feed, batch_id, line`` for events given as ``sport, event_date, batch_id, data``."""
    head = F.to_json(F.struct("sport", F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
                              "batch_id", F.lit(ODDS_SOURCE).alias("source")))
    return events.select(F.lit("odds").alias("feed"), "batch_id", _with_payload(head, "event").alias("line"))


def envelope_lines(matches_raw: DataFrame, teams_raw: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """One NDJSON envelope line per raw row: ``feed, batch_id, line``."""
    def football(feed: str, df: DataFrame, key: str) -> DataFrame:
        head = F.to_json(F.struct("competition", "batch_id", F.lit(FOOTBALL_SOURCE).alias("source")))
        return df.select(F.lit(feed).alias("feed"), "batch_id", _with_payload(head, key).alias("line"))

    return football("matches", matches_raw, "match").unionByName(football("teams", teams_raw, "team")) \
        .unionByName(odds_envelopes(odds_raw))


def write_ndjson_batches(lines: DataFrame, out_dir: str) -> None:
    """Write one UTF-8 NDJSON file per feed and batch under ``out_dir/feed=<f>/batch_id=<b>/``."""
    (lines.repartition("feed", "batch_id").write.mode("errorifexists")
     .partitionBy("feed", "batch_id").text(out_dir))


def write_files(lines: DataFrame, folder: str) -> None:
    """Write lines as one gzipped NDJSON file per ``feed, landed_at, file``, in order of ``line_no``.

    The files lie in ``folder/feed=<feed>/landed_at=<time>/file=<file>/``.  Payloads
    repeat their field names in every line, so they take a small part of the room packed.
    """
    keys = ["feed", "landed_at", "file"]
    (lines.withColumn("landed_at", F.date_format("landed_at", LANDED_FORMAT)).repartition(*keys)
     .sortWithinPartitions(*keys, "line_no").select(*keys, "line")
     .write.partitionBy(*keys).option("lineSep", "\n").option("compression", "gzip").text(folder))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files below ``folder``: ``file_name`` (its path), ``line_no`` (NULL), ``line, landed_at``.

    A file landed at the time in its path, or else when it was last changed.
    """
    path = F.col("_metadata.file_path")
    named = F.try_to_timestamp(F.regexp_extract(path, "/landed_at=([^/]+)/", 1), F.lit(LANDED_FORMAT))
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
            .select(path.alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"),
                    F.convert_timezone(None, F.lit("UTC"), F.coalesce(named, F.col("_metadata.file_modification_time"))
                                       .cast("timestamp_ntz")).alias("landed_at")))
