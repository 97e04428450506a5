"""The declared data checks of every model and list, evaluated together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchmart.operators.quality import Checks, evaluate

#: Checks declared per relation: uniqueness, not-null, accepted values and the
#: duplicate-match test (37 checks in all).
DECLARED_CHECKS: dict[str, Checks] = {
    "stg_matches": Checks(unique=["match_id"],
                          not_null=["match_id", "match_at_utc", "home_team_name", "away_team_name"]),
    "stg_odds_events": Checks(unique=["odds_event_id"],
                              not_null=["odds_event_id", "event_at_utc", "home_team_name", "away_team_name"]),
    "stg_odds_market_lines": Checks(unique=["price_id"], not_null=["price_id", "odds_event_id", "market_id"]),
    "int_matches_with_odds": Checks(unique=["match_id"], not_null=["match_id"]),
    "fct_matches": Checks(unique=["match_id"], not_null=["match_id"], duplicate_key="match_id"),
    "fct_match_vs_odds": Checks(unique=["match_id"], not_null=["match_id"]),
    "fct_team_match_stats": Checks(unique=["team_match_pk"], not_null=["team_match_pk"]),
    "dim_team": Checks(unique=["team_id"], not_null=["team_id"]),
    "fct_team_form": Checks(not_null=["team", "competition", "match_at_utc", "match_result", "points"],
                            accepted_values={"match_result": ["WIN", "DRAW", "LOSS"]}),
    "map_teams": Checks(unique=["football_api_name"], not_null=["football_api_name", "odds_api_name"]),
    "map_participants": Checks(unique=["participant_name_raw"],
                               not_null=["participant_name_raw", "participant_name_clean"]),
}


def quality_report(relations: Mapping[str, DataFrame],
                   checks: Mapping[str, Checks] | None = None) -> DataFrame:
    """One row per declared check: ``relation, column, check, failures, passed``.

    ``relations`` maps each relation name to its DataFrame; pass materialised
    tables so each relation is not recomputed for every check.
    """
    checks = DECLARED_CHECKS if checks is None else checks
    out = None
    for name, declared in checks.items():
        part = evaluate(name, relations[name], declared)
        out = part if out is None else out.unionByName(part)
    return out
