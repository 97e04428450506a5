-- requires: int_matches_normalized, stg_odds_events
SELECT n.*, e.odds_event_id, e.match_status AS odds_match_status, e.home_goals, e.away_goals, e.venue_name,
       e.season_name, e.event_at_utc AS odds_event_at_utc
FROM int_matches_normalized n
LEFT JOIN map_teams h ON h.football_api_name = n.home_team_norm
LEFT JOIN map_teams a ON a.football_api_name = n.away_team_norm
LEFT JOIN stg_odds_events e ON e.home_team_name = coalesce(h.odds_api_name, n.home_team_norm)
                           AND e.away_team_name = coalesce(a.odds_api_name, n.away_team_norm)
