"""Streaming change records of sportsbook prices."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from matchmart.operators.nested import flatten_prices
from matchmart.streaming import landing as landing_streams
from matchmart.streaming.landing import LOADED_SCHEMA, load_landed_stream, read_output

CHANGE_COLUMNS = ["price_id", "file_name", "line_no", "landed_at", "odds_price", "previous_price"]


#: Per-price state of the change stream: whether the price was seen, its last
#: value and the position (landing time in microseconds, file, line) of its
#: last applied appearance.
STATE_SCHEMA = ("seen boolean, last_price bigint, last_at_us bigint, last_file string, last_line bigint")


def _advance_price(key, batches, state):
    """Apply one price's new appearances in landing order and emit its change records.

    Appearances at or before the position that earlier calls have reached come
    too late for the sequence: they change nothing and are emitted as ``late``.
    If one line lists the price more than once, its values count from low to high.
    """
    (price_id,) = key
    if state.exists:
        seen, last_price, last_at, last_file, last_line = state.get
        last_price = None if last_price is None or pd.isna(last_price) else int(last_price)
    else:
        seen, last_price, last_at, last_file, last_line = False, None, None, None, None
    reached = (last_at, last_file, last_line) if seen else None
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["landed_at_us", "file_name", "line_no", "odds_price"])
    out = []
    for at, landed_at, file_name, line_no, price in rows[
            ["landed_at_us", "landed_at", "file_name", "line_no", "odds_price"]].itertuples(index=False, name=None):
        if reached and (at, file_name, line_no) <= reached:
            out.append((price_id, file_name, int(line_no), landed_at, None if pd.isna(price) else int(price), None, True))
            continue
        price = None if pd.isna(price) else int(price)
        if not seen or price != last_price:
            out.append((price_id, file_name, int(line_no), landed_at, price, last_price if seen else None, False))
        seen, last_price, last_at, last_file, last_line = True, price, int(at), file_name, int(line_no)
    state.update((seen, last_price, last_at, last_file, last_line))
    yield pd.DataFrame({
        "price_id": pd.Series([o[0] for o in out], dtype=object),
        "file_name": pd.Series([o[1] for o in out], dtype=object),
        "line_no": pd.array([o[2] for o in out], dtype="Int64"),
        "landed_at": pd.to_datetime(pd.Series([o[3] for o in out], dtype=object)),
        "odds_price": pd.array([o[4] for o in out], dtype="Int64"),
        "previous_price": pd.array([o[5] for o in out], dtype="Int64"),
        "late": pd.array([o[6] for o in out], dtype=bool),
    })


def price_changes_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> None:
    """Emit price change records for every newly landed odds file.

    Two chained streams: the landed-file loader validates files and stores
    the accepted envelopes; a second stream flattens their prices and keeps,
    per price, its last value in Spark's state store
    (``applyInPandasWithState``), so each micro-batch touches only the prices
    it contains.  Change records go to a file sink, which commits each
    micro-batch exactly once.
    """
    out = out_dir.rstrip("/")
    cp = checkpoint.rstrip("/")
    load_landed_stream(spark, landing_dir, f"{out}/loaded", f"{cp}/load")
    envelopes = (spark.readStream.schema(LOADED_SCHEMA + ", load_epoch bigint")
                 .parquet(f"{out}/loaded/loaded_envelopes").where(F.col("feed") == "odds"))
    prices = flatten_prices(envelopes.select("file_name", "line_no", "loaded_at", "data"),
                            keep=("file_name", "line_no", "loaded_at"))
    rows = prices.where(F.col("price_id").isNotNull()).select(
        "price_id", "file_name", "line_no", F.col("loaded_at").alias("landed_at"),
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col("loaded_at")).alias("landed_at_us"),
        "odds_price")
    changes = rows.groupBy("price_id").applyInPandasWithState(
        _advance_price, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = (changes.writeStream.format("parquet").option("path", f"{out}/price_changes")
              .option("checkpointLocation", f"{cp}/changes").outputMode("append"))
    if landing_streams.KEEP_RUNNING_EVERY:
        writer.trigger(processingTime=landing_streams.KEEP_RUNNING_EVERY).start()
        return
    writer.trigger(availableNow=True).start().awaitTermination()


CHANGE_SCHEMA = ("price_id string, file_name string, line_no bigint, landed_at timestamp_ntz, odds_price bigint, "
                 "previous_price bigint, late boolean")


def _emitted(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, f"{out_dir.rstrip('/')}/price_changes", CHANGE_SCHEMA)


def emitted_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every change record emitted so far (empty before any odds file landed)."""
    return _emitted(spark, out_dir).where(~F.col("late")).select(*CHANGE_COLUMNS)


def late_appearances(spark: SparkSession, out_dir: str) -> DataFrame:
    """Prices of files that arrived after a later file had moved the same price on.

    They are in no change record; rerun the stream from the start to sort them in.
    """
    return _emitted(spark, out_dir).where("late").drop("late", "previous_price")
