"""Single building blocks of the models, each applied on its own to the raw
tables so it can be run, inspected and timed in isolation.

Every function takes a session and the folder holding the raw tables and
lists, and returns a DataFrame whose size grows with those tables.  Blocks
that already exist as a model or report are exposed by the corresponding
function in :mod:`matchmart.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart import schemas
from matchmart.functions import load_time
from matchmart.jobs import relations
from matchmart.operators import quality
from matchmart.operators.nested import explode_present, parse_payload
from matchmart.plans import bronze, marts, staging
from matchmart.session import new_work_dir
from matchmart.sources import api_pages, landing
from matchmart.sources.tables import RawTables


def wrap_envelope(spark: SparkSession, base_dir: str, batch_id: str | None = None) -> DataFrame:
    """Records of the saved API pages tagged as load envelopes: the run's batch id
    (if not given, the hour of the fetch), the requested competition and the source."""
    records = api_pages.unwrap_api_pages(RawTables(spark, base_dir).api_pages)
    pages = RawTables(spark, base_dir).api_pages.select("request_id", "fetched_at")
    tagged = records.join(pages, "request_id")
    return tagged.select(
        "feed", "competition",
        (F.lit(batch_id) if batch_id else F.date_format(F.date_trunc("hour", F.col("fetched_at")), "yyyyMMdd_HHmmss"))
        .alias("batch_id"),
        "source", F.col("record").alias("payload"))


def scan_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three raw tables scanned with their declared schemas, in one layout."""
    raw = RawTables(spark, base_dir)
    return bronze.all_bronze(raw.matches_raw, raw.teams_raw, raw.odds_raw)


def materialize_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the newest fixture snapshots as a temporary view recomputed on each read."""
    relations(spark, base_dir).stg_matches.createOrReplaceTempView("stg_matches")
    return spark.table("stg_matches")


def load_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both alias lists as stored, tagged with their list name."""
    raw = RawTables(spark, base_dir)
    return (raw.map_teams.select(F.lit("map_teams").alias("list"), F.col("football_api_name").alias("name"),
                                 F.col("odds_api_name").alias("alias"))
            .unionByName(raw.map_participants.select(F.lit("map_participants").alias("list"),
                                                     F.col("participant_name_raw").alias("name"),
                                                     F.col("participant_name_clean").alias("alias"))))


def load_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes of the landed files stamped with the current UTC time as their load time."""
    env = landing.parse_envelopes(RawTables(spark, base_dir).landing_lines)
    return env.withColumn("loaded_at", load_time())


def extract_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw fixture snapshot with its payload fields as typed columns."""
    return staging.typed_matches(RawTables(spark, base_dir).matches_raw)


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished fixtures of the newest snapshots."""
    return relations(spark, base_dir).stg_matches.where(F.col("match_status") == "FINISHED")


def flatten_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per team element of every raw odds event."""
    e = RawTables(spark, base_dir).odds_raw.select("batch_id", parse_payload("data", schemas.ODDS_HEADER).alias("e"))
    return explode_present(e, "e.teams", "t", keep=["batch_id", F.col("e.event_id").alias("odds_event_id")]) \
        .select("batch_id", "odds_event_id", "t.*")


def inner_join_using(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home, away and draw closing odds per event: events joined to their closing prices."""
    r = relations(spark, base_dir)
    return marts.event_closing_odds(r.stg_odds_events, r.stg_odds_market_lines)


def anti_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds-feed team names with no row in the team alias list."""
    r = relations(spark, base_dir)
    names = (r.stg_odds_events.select(F.col("home_team_name").alias("name"))
             .union(r.stg_odds_events.select(F.col("away_team_name").alias("name"))).distinct())
    return names.join(r.raw.map_teams.select(F.col("odds_api_name").alias("name")), "name", "left_anti")


def union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct home and away team names of all odds events."""
    ev = relations(spark, base_dir).stg_odds_events
    return ev.select(F.col("home_team_name").alias("name")).union(
        ev.select(F.col("away_team_name").alias("name"))).distinct()


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match fact in presentation order: competition, then local date and time, newest first."""
    return relations(spark, base_dir).fct_matches.orderBy(
        F.col("competition").asc_nulls_last(), F.col("match_date_pl").desc_nulls_first(),
        F.col("match_time_pl").desc_nulls_first())


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match ids occurring more than once in the match fact (NULL ignored)."""
    return quality.unique_failures(relations(spark, base_dir).fct_matches, "match_id")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest fixture snapshots with a missing team name."""
    m = relations(spark, base_dir).stg_matches
    return m.where(F.col("home_team_name").isNull() | F.col("away_team_name").isNull())


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form rows whose result is outside WIN, DRAW, LOSS."""
    return quality.accepted_values_failures(relations(spark, base_dir).fct_team_form, "match_result",
                                            ["WIN", "DRAW", "LOSS"])


def materialize_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a stored table by a full recomputation (the dimension of teams) and return it."""
    path = new_work_dir(spark, "dim_team")
    relations(spark, base_dir).dim_team.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
