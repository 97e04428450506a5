"""Staging models: typed, deduplicated relations over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import schemas
from matchmart.functions import json_long
from matchmart.operators.dedup import latest_per_key
from matchmart.operators.lookup import map_names
from matchmart.operators.nested import explode_present, flatten_prices, json_timestamp, parse_payload

STG_MATCHES_COLUMNS = ["match_id", "match_at_utc", "match_status", "home_team_id", "home_team_name",
                       "away_team_id", "away_team_name", "home_score", "away_score", "competition",
                       "batch_id", "loaded_at"]


def typed_matches(matches_raw: DataFrame) -> DataFrame:
    """Every raw fixture snapshot with the payload fields as typed columns."""
    m = matches_raw.select("competition", "batch_id", "loaded_at",
                           parse_payload("data", schemas.MATCH_PAYLOAD).alias("m"))
    return m.select(
        json_long("m.id").alias("match_id"),
        json_timestamp(F.col("m.utcDate")).alias("match_at_utc"),
        F.col("m.status").alias("match_status"),
        json_long("m.homeTeam.id").alias("home_team_id"),
        F.col("m.homeTeam.name").alias("home_team_name"),
        json_long("m.awayTeam.id").alias("away_team_id"),
        F.col("m.awayTeam.name").alias("away_team_name"),
        json_long("m.score.fullTime.home").alias("home_score"),
        json_long("m.score.fullTime.away").alias("away_score"),
        "competition", "batch_id", "loaded_at",
    )


def stg_matches(matches_raw: DataFrame) -> DataFrame:
    """Newest snapshot of every match (key ``match_id``; NULL ids form one group)."""
    return latest_per_key(typed_matches(matches_raw), ["match_id"])


STG_TEAMS_COLUMNS = ["team_id", "team_name", "short_name", "tla", "country", "competition",
                     "batch_id", "loaded_at"]


def typed_teams(teams_raw: DataFrame) -> DataFrame:
    """Every raw team snapshot with the payload fields as typed columns."""
    t = teams_raw.select("competition", "batch_id", "loaded_at",
                         parse_payload("data", schemas.TEAM_PAYLOAD).alias("t"))
    return t.select(
        json_long("t.id").alias("team_id"),
        F.col("t.name").alias("team_name"),
        F.col("t.shortName").alias("short_name"),
        F.col("t.tla").alias("tla"),
        F.col("t.area.name").alias("country"),
        "competition", "batch_id", "loaded_at",
    )


def stg_teams(teams_raw: DataFrame) -> DataFrame:
    """Newest snapshot of every team within every competition."""
    return latest_per_key(typed_teams(teams_raw), ["competition", "team_id"])


def stg_odds_events(odds_raw: DataFrame) -> DataFrame:
    """One row per odds event, each column the maximum over all its snapshots.

    Every raw row is expanded to its ``teams`` elements (rows without teams
    contribute nothing) and each output column is an independent maximum
    over the event's elements: this is not the newest snapshot, so a status
    of SCHEDULED outranks FINAL and a lowered score keeps the old value.
    Maxima combine map-side, so the heavily repeated listing is reduced in
    every input task before the shuffle.
    """
    e = odds_raw.select("batch_id", "loaded_at",
                        parse_payload("data", schemas.ODDS_HEADER).alias("e"))
    t = explode_present(e, "e.teams", "t", keep=[
        F.col("e.event_id").alias("odds_event_id"),
        json_timestamp(F.col("e.event_date")).alias("event_at_utc"),
        F.replace(F.col("e.score.event_status"), F.lit("STATUS_"), F.lit("")).alias("match_status"),
        json_long("e.score.score_home").alias("home_goals"),
        json_long("e.score.score_away").alias("away_goals"),
        F.col("e.score.venue_name").alias("venue_name"),
        F.col("e.schedule.season_type").alias("season_name"),
        json_long("e.sport_id").alias("sport_id"),
        "batch_id", "loaded_at"])
    home = F.col("t.is_home")
    away = F.col("t.is_away")
    return t.groupBy("odds_event_id").agg(
        F.max("event_at_utc").alias("event_at_utc"),
        F.max(F.when(home, F.col("t.name"))).alias("home_team_name"),
        F.max(F.when(away, F.col("t.name"))).alias("away_team_name"),
        F.max(F.when(home, json_long("t.team_id"))).alias("home_team_odds_id"),
        F.max(F.when(away, json_long("t.team_id"))).alias("away_team_odds_id"),
        F.max("match_status").alias("match_status"),
        F.max("home_goals").alias("home_goals"),
        F.max("away_goals").alias("away_goals"),
        F.max("venue_name").alias("venue_name"),
        F.max("season_name").alias("season_name"),
        F.max("sport_id").alias("sport_id"),
        F.max("batch_id").alias("batch_id"),
        F.max("loaded_at").alias("loaded_at"),
    )


STG_ODDS_MARKET_LINES_COLUMNS = [
    "odds_event_id", "event_at_utc", "market_id", "market_name", "market_description",
    "participant_id", "participant_name_raw", "participant_name", "participant_type", "line_id",
    "line_value", "sportsbook_id", "price_id", "odds_price", "price_delta", "is_main_line",
    "odds_updated_at", "odds_closed_at", "batch_id", "loaded_at"]


#: Payload text whose prices one task sorts; they take about three times as much memory.
PAYLOAD_BYTES = 32 << 20


def stg_odds_market_lines(odds_raw: DataFrame, map_participants: DataFrame) -> DataFrame:
    """Newest snapshot of every price (key ``price_id``; NULL ids form one group).

    ``participant_name`` is the repair list's clean name for an exactly equal
    raw name, else the raw name, with an empty name turned to NULL.

    A task that reads payloads makes many times their size in prices.  They
    are dealt out by id before they are sorted, so that no task has to sort
    all prices of one input split, and to more tasks the more text there is.
    """
    prices = flatten_prices(odds_raw).drop("event_status")
    text = odds_raw.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    tasks = max(int(odds_raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), text // PAYLOAD_BYTES)
    latest = latest_per_key(prices.repartition(tasks, "price_id"), ["price_id"])
    named = map_names(latest, "participant_name_raw", map_participants,
                      "participant_name_raw", "participant_name_clean", "_mapped")
    named = named.withColumn("participant_name", F.nullif(F.col("_mapped"), F.lit("")))
    return named.select(*STG_ODDS_MARKET_LINES_COLUMNS)


def odds_price_snapshots(odds_raw: DataFrame) -> DataFrame:
    """Full price history: every price entry of every raw odds row, no deduplication."""
    prices = flatten_prices(odds_raw, keep=("batch_id", "event_date", "loaded_at"))
    return prices.select(
        "odds_event_id", "market_id", "participant_id", "participant_name_raw", "participant_type",
        "line_id", "line_value", "sportsbook_id", "price_id", "odds_price", "price_delta",
        "is_main_line", "odds_updated_at", "odds_closed_at", "event_status", "batch_id",
        "event_date", "loaded_at")


def int_team_mapping(map_teams: DataFrame) -> DataFrame:
    """The team alias list, fixture-feed name to odds-feed name, unchanged."""
    return map_teams.select("football_api_name", "odds_api_name")
