-- requires: stg_matches
WITH m AS (
  SELECT *, (year(match_at_utc) - CASE WHEN month(match_at_utc) >= 7 THEN 0 ELSE 1 END)::INTEGER AS season
  FROM stg_matches WHERE match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL
), t AS (
  SELECT competition, season, home_team_id AS team_id, home_score AS gf, away_score AS ga FROM m
  UNION ALL
  SELECT competition, season, away_team_id, away_score, home_score FROM m
), g AS (
  SELECT competition, season, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
         count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
         sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
  FROM t WHERE team_id IS NOT NULL GROUP BY ALL
)
SELECT competition, season, team_id, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, (3 * won + drawn)::BIGINT AS points,
       (row_number() OVER (PARTITION BY competition, season
                           ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team_id))::INTEGER
       AS position
FROM g
