"""Streaming loads and monitors over the landing area."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from matchmart import schemas
from matchmart.operators.dedup import latest_per_key
from matchmart.plans.staging import STG_MATCHES_COLUMNS, typed_matches
from matchmart.sources import landing
from matchmart.sources.versioned import VersionedTable


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of landed lines, ``files_per_trigger`` landed files per micro-batch, oldest first."""
    return (spark.readStream.schema(schemas.LANDING_LINES)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


LOADED_SCHEMA = ("feed string, file_name string, line_no bigint, batch_id string, competition string, "
                 "sport string, event_date date, loaded_at timestamp_ntz, data string")
FILE_STATUS_SCHEMA = ("feed string, batch_id string, file_name string, records bigint, malformed_lines bigint, "
                      "landed_at timestamp_ntz")
MATCH_STATE_SCHEMA = ("match_id bigint, match_at_utc timestamp_ntz, match_status string, home_team_id bigint, "
                      "home_team_name string, away_team_id bigint, away_team_name string, home_score bigint, "
                      "away_score bigint, competition string, batch_id string, loaded_at timestamp_ntz")


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A streaming job's stored output; empty (with ``schema``) if nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows so that replaying the micro-batch replaces them.

    Rows go to partitions that include the micro-batch id, written with
    dynamic partition overwrite.
    """
    parts = (partition_by or []) + ["load_epoch"]
    (df.withColumn("load_epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


#: Trigger interval for jobs that keep running (``None``: process what has landed, then stop).
KEEP_RUNNING_EVERY: str | None = None


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                        name: str | None = None, every: str | None = None) -> StreamingQuery:
    """Process every landed file not yet consumed, then stop.

    With ``every`` (for example ``"1 minute"``, or the module default
    :data:`KEEP_RUNNING_EVERY`) the query keeps running and picks up new
    files at that interval; the caller owns the returned query.
    """
    every = every or KEEP_RUNNING_EVERY
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def load_landed_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> None:
    """Load newly landed files into the raw tables exactly once.

    Per micro-batch: files with a malformed line are reported under
    ``out_dir/rejected_files``; the envelopes of the other files are stored
    under ``out_dir/loaded_envelopes`` and appended to
    ``out_dir/raw/<table>`` partitioned by run batch.
    """
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        envelopes = landing.parse_envelopes(batch).persist()
        write_epoch(landing.rejected_files(batch), f"{out}/rejected_files", epoch_id)
        write_epoch(envelopes, f"{out}/loaded_envelopes", epoch_id)
        for feed, table in landing.RAW_TABLE_OF_FEED.items():
            rows = envelopes.where(F.col("feed") == feed).select(*landing.RAW_COLUMNS[feed])
            if rows.take(1):
                write_epoch(rows, f"{out}/raw/{table}", epoch_id, partition_by=["batch_id"])
        envelopes.unpersist()
        batch.unpersist()

    run_until_caught_up(landing_stream(spark, landing_dir), checkpoint, handle, None)


def loaded_envelopes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The envelopes stored by :func:`load_landed_stream`."""
    return read_output(spark, f"{out_dir.rstrip('/')}/loaded_envelopes", LOADED_SCHEMA).select(*landing.LOADED_COLUMNS)


def latest_match_state_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint: str) -> None:
    """Keep the newest snapshot of every fixture, upserted after each landed file.

    A snapshot is loaded at its file's ``landed_at``; the newest one wins.
    Upserting is a newest-per-key over the stored state and the new rows, so
    replaying a micro-batch changes nothing.  Each new state is published
    atomically as a new version of the state table.
    """
    state = VersionedTable(spark, state_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        env = landing.parse_envelopes(batch).where(F.col("feed") == "matches")
        raw_rows = env.select("batch_id", "competition", "loaded_at", "data")
        if not raw_rows.take(1):
            return
        fresh = typed_matches(raw_rows)
        if state.current(before_tag=epoch_id) is None:
            merged = fresh
        else:
            merged = state.read(before_tag=epoch_id).select(*STG_MATCHES_COLUMNS).unionByName(fresh)
        state.publish(latest_per_key(merged, ["match_id"]), tag=epoch_id)

    run_until_caught_up(landing_stream(spark, landing_dir), checkpoint, handle)


def latest_match_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The current fixture state kept by :func:`latest_match_state_stream` (empty before any fixture landed)."""
    state = VersionedTable(spark, state_root)
    if state.current() is None:
        return spark.createDataFrame([], MATCH_STATE_SCHEMA)
    return state.read().select(*STG_MATCHES_COLUMNS)


def load_monitor_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> None:
    """Record per landed file its feed, run batch, records and whether it was rejected."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        status = landing.file_status(batch).select(
            landing.feed_of(F.col("file_name")).alias("feed"),
            landing.batch_of(F.col("file_name")).alias("batch_id"),
            "file_name", "records", "malformed_lines", "landed_at")
        write_epoch(status, f"{out}/file_status", epoch_id)

    run_until_caught_up(landing_stream(spark, landing_dir), checkpoint, handle)


def load_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running counts per feed and run batch over every file seen so far."""
    status = read_output(spark, f"{out_dir.rstrip('/')}/file_status", FILE_STATUS_SCHEMA)
    per_file = status.groupBy("feed", "batch_id", "file_name").agg(
        F.max("records").alias("records"), F.max("malformed_lines").alias("malformed_lines"),
        F.max("landed_at").alias("landed_at"))
    rejected = F.col("malformed_lines") > 0
    return per_file.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(rejected).alias("rejected_files"),
        F.sum(F.when(rejected, F.lit(0)).otherwise(F.col("records"))).cast("bigint").alias("records"),
        F.max("landed_at").alias("last_landed_at"),
    )
