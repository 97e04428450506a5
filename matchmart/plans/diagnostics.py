"""Diagnostics: proposed aliases for names the alias lists do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.matching import best_candidates


def _event_team_names(stg_odds_events: DataFrame) -> DataFrame:
    return (stg_odds_events.select(F.col("home_team_name").alias("name"))
            .union(stg_odds_events.select(F.col("away_team_name").alias("name"))).distinct())


def diag_missing_team_mappings(stg_odds_events: DataFrame, map_teams: DataFrame,
                               stg_teams: DataFrame) -> DataFrame:
    """Odds-feed team names absent from the alias list, each with the official
    club name that scores best (equality 100, containment 95, else Jaro-Winkler)."""
    names = _event_team_names(stg_odds_events)
    known = map_teams.select(F.col("odds_api_name").alias("name"))
    missing = names.join(known, "name", "left_anti")
    candidates = stg_teams.select(F.col("team_name").alias("cand"))
    best = best_candidates(missing, "name", candidates, "cand", kind="tiered")
    return best.select(F.col("name").alias("odds_api_name"),
                       F.col("candidate").alias("proposed_football_api_name"),
                       F.col("score").cast("int").alias("confidence"))


def diag_missing_participant_mappings(stg_odds_events: DataFrame, market_lines: DataFrame,
                                      map_participants: DataFrame) -> DataFrame:
    """Raw team participant names matching neither an event team nor the repair
    list, each with the event team name of best Jaro-Winkler similarity."""
    raw = (market_lines.where((F.col("participant_type") == "TYPE_TEAM")
                              & F.col("participant_name_raw").isNotNull()
                              & (F.col("participant_name_raw") != ""))
           .select(F.col("participant_name_raw").alias("name")).distinct())
    teams = _event_team_names(stg_odds_events).where(F.col("name").isNotNull())
    repaired = map_participants.select(F.col("participant_name_raw").alias("name"))
    unmatched = raw.join(teams, "name", "left_anti").join(repaired, "name", "left_anti")
    best = best_candidates(unmatched, "name", teams, "name", kind="similarity")
    return best.select(F.col("name").alias("unmatched_name"),
                       F.col("candidate").alias("proposed_match"),
                       F.col("score").cast("int").alias("confidence"))
