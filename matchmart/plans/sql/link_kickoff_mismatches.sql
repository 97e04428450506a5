-- requires: int_matches_with_odds
SELECT match_id, odds_event_id, competition, home_team_name, away_team_name, match_at_utc, odds_event_at_utc,
       (abs(date_diff('minute', match_at_utc, odds_event_at_utc)) / 60.0)::DOUBLE AS gap_hours
FROM int_matches_with_odds
WHERE odds_event_id IS NOT NULL AND match_at_utc IS NOT NULL AND odds_event_at_utc IS NOT NULL
  AND abs(date_diff('minute', match_at_utc, odds_event_at_utc)) / 60.0 > 24
