-- requires: int_matches_with_odds
WITH l AS (
  SELECT *, timezone('Europe/Warsaw', timezone('UTC', match_at_utc)) AS match_at_pl FROM int_matches_with_odds
)
SELECT match_id, competition, match_at_utc, match_at_pl, match_at_pl::DATE AS match_date_pl,
       strftime(match_at_pl, '%H:%M') AS match_time_pl, home_team_name, away_team_name, home_score, away_score,
       match_status,
       CASE WHEN home_score > away_score THEN 'HOME_WIN' WHEN away_score > home_score THEN 'AWAY_WIN'
            ELSE 'DRAW' END AS result,
       loaded_at
FROM l
