-- requires: stg_matches
WITH m AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_score ELSE away_score END AS ag,
         CASE WHEN home_team_id < away_team_id THEN away_score ELSE home_score END AS bg, match_at_utc
  FROM stg_matches
  WHERE match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS meetings, count(*) FILTER (WHERE ag > bg) AS a_wins,
       count(*) FILTER (WHERE bg > ag) AS b_wins, count(*) FILTER (WHERE ag = bg) AS draws,
       sum(ag)::BIGINT AS a_goals, sum(bg)::BIGINT AS b_goals, max(match_at_utc) AS last_met_at
FROM m GROUP BY team_a, team_b
