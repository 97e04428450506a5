"""Intermediate models: alias-normalised matches and their link to odds events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.lookup import left_join_nonnull_keys, map_names, small_enough_to_broadcast

INT_MATCHES_WITH_ODDS_EVENT_COLUMNS = ["odds_event_id", "odds_match_status", "home_goals", "away_goals",
                                       "venue_name", "season_name", "odds_event_at_utc"]


def int_matches_normalized(stg_matches: DataFrame, team_mapping: DataFrame) -> DataFrame:
    """Every match plus the odds feed's spelling of both team names.

    ``*_norm`` is the alias list's odds-feed name for an exactly equal
    official name, else the official name itself.
    """
    small = small_enough_to_broadcast(team_mapping)
    out = map_names(stg_matches, "home_team_name", team_mapping, "football_api_name", "odds_api_name",
                    "home_team_norm", broadcast_ok=small)
    out = map_names(out, "away_team_name", team_mapping, "football_api_name", "odds_api_name",
                    "away_team_norm", broadcast_ok=small)
    return out.select(*stg_matches.columns, "home_team_norm", "away_team_norm")


def int_matches_with_odds(matches_normalized: DataFrame, team_mapping: DataFrame,
                          stg_odds_events: DataFrame) -> DataFrame:
    """Link every match to the odds events with the same home and away names.

    The alias lookup is applied once more to the normalised names before the
    comparison.  Names are the only join key -- no date or competition -- so a
    pairing that recurs links a match to several events (one row per event);
    unlinked matches keep one row with NULL event columns.  Both sides are
    large, so this is a shuffle join on the two name columns; matches with a
    NULL name cannot link and bypass the shuffle.
    """
    small = small_enough_to_broadcast(team_mapping)
    keyed = map_names(matches_normalized, "home_team_norm", team_mapping, "football_api_name",
                      "odds_api_name", "_home_key", broadcast_ok=small)
    keyed = map_names(keyed, "away_team_norm", team_mapping, "football_api_name", "odds_api_name",
                      "_away_key", broadcast_ok=small)
    events = stg_odds_events.select(
        F.col("home_team_name").alias("_ev_home"),
        F.col("away_team_name").alias("_ev_away"),
        "odds_event_id",
        F.col("match_status").alias("odds_match_status"),
        "home_goals", "away_goals", "venue_name", "season_name",
        F.col("event_at_utc").alias("odds_event_at_utc"),
    )
    joined = left_join_nonnull_keys(keyed, events, ["_home_key", "_away_key"], ["_ev_home", "_ev_away"],
                                    INT_MATCHES_WITH_ODDS_EVENT_COLUMNS)
    return joined.select(*matches_normalized.columns, *INT_MATCHES_WITH_ODDS_EVENT_COLUMNS)
