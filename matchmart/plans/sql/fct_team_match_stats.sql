-- requires: int_matches_with_odds
WITH sides AS (
  SELECT match_id, match_at_utc, competition, season_name, home_team_name AS team, away_team_name AS opponent,
         'HOME' AS match_location, home_score AS goals_for, away_score AS goals_against, batch_id, loaded_at
  FROM int_matches_with_odds WHERE match_status = 'FINISHED'
  UNION ALL
  SELECT match_id, match_at_utc, competition, season_name, away_team_name, home_team_name,
         'AWAY', away_score, home_score, batch_id, loaded_at
  FROM int_matches_with_odds WHERE match_status = 'FINISHED'
), pts AS (
  SELECT *, (CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END)::INTEGER
         AS points FROM sides
)
SELECT md5(coalesce(match_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(team, '_dbt_utils_surrogate_key_null_')) AS team_match_pk,
       match_id, match_at_utc, competition, season_name, team, opponent, match_location, goals_for, goals_against,
       goals_for - goals_against AS goal_differential, points,
       CASE points WHEN 3 THEN 'WIN' WHEN 1 THEN 'DRAW' ELSE 'LOSS' END AS match_result, batch_id, loaded_at
FROM pts
