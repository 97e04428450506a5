"""Saved paginated API responses turned into tagged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.operators.nested import STRICT
from matchmart.sources.landing import is_json_object

#: The key of each feed's record list in a response.
LIST_KEYS = {"matches": "matches", "teams": "teams", "odds": "events"}

_BODY = T.StructType([T.StructField(k, T.ArrayType(T.StringType())) for k in LIST_KEYS.values()])


def unwrap_api_pages(api_pages: DataFrame, source: str = "football_api") -> DataFrame:
    """One row per element of each successful page's record list.

    The list is the one under the key of the page's feed; a missing,
    null or empty list gives no rows, and only HTTP 200 pages are read.
    Each record is kept as JSON text with its 1-based position on the page.
    (``posexplode_outer`` plus a position filter keeps Spark from parsing
    the body a second time for a derived non-empty filter.)
    """
    ok = api_pages.where(F.col("status_code") == 200)
    body = F.from_json("body", _BODY, STRICT)
    records = F.coalesce(*(F.when(F.col("feed") == feed, body[key]) for feed, key in LIST_KEYS.items()))
    rows = (ok.select("request_id", "page", "feed", "competition", F.posexplode_outer(records).alias("pos", "record"))
            .where(F.col("pos").isNotNull()))
    return rows.select("request_id", "page", (F.col("pos") + 1).cast("bigint").alias("item_no"), "feed",
                       "competition", F.lit(source).alias("source"), "record")


#: What identifies a request of a run to the odds feed.
ODDS_REQUEST = ["batch_id", "sport", "event_date"]


def odds_answers(responses: DataFrame) -> DataFrame:
    """The request id of the first usable response to every request, NULL if there is none.

    Usable is a response with status 200 and a JSON object as body; ties go to the smaller id.
    """
    usable = (F.col("status_code") == 200) & is_json_object("body")
    first = F.min(F.when(usable, F.struct("fetched_at", "request_id")))
    return responses.groupBy(*ODDS_REQUEST).agg(first["request_id"].alias("request_id"))


def unanswered_batches(answers: DataFrame) -> DataFrame:
    """Runs that gave up at a request: ``batch_id`` and how many requests have no answer."""
    return answers.where("request_id IS NULL").groupBy("batch_id").agg(F.count("*").alias("unanswered"))


def answered_events(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """``batch_id, sport, event_date, data`` for every event of every answer in runs without an unanswered request."""
    complete = answers.join(unanswered_batches(answers), "batch_id", "left_anti").select("request_id")
    events = F.from_json("body", "struct<events: array<string>>")["events"]
    return (responses.join(complete, "request_id", "left_semi").select(*ODDS_REQUEST, F.posexplode_outer(events).alias("pos", "data"))
            .where(F.col("pos").isNotNull()).drop("pos"))
