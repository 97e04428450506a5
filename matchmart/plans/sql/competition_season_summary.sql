-- requires: stg_matches
WITH m AS (
  SELECT *, (year(match_at_utc) - CASE WHEN month(match_at_utc) >= 7 THEN 0 ELSE 1 END)::INTEGER AS season,
         match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL AS scored
  FROM stg_matches
), ids AS (
  SELECT competition, season, home_team_id AS t FROM m UNION ALL SELECT competition, season, away_team_id FROM m
), teams AS (
  SELECT competition, season, count(DISTINCT t) AS teams FROM ids GROUP BY ALL
), base AS (
  SELECT competition, season, count(*) AS fixtures, count(*) FILTER (WHERE match_status = 'FINISHED') AS finished,
         count(*) FILTER (WHERE match_status = 'POSTPONED') AS postponed,
         count(*) FILTER (WHERE match_status = 'CANCELLED') AS cancelled,
         coalesce(sum(CASE WHEN scored THEN home_score + away_score END), 0)::BIGINT AS goals,
         count(*) FILTER (WHERE scored) AS n_scored
  FROM m GROUP BY ALL
)
SELECT b.competition, b.season, fixtures, finished, postponed, cancelled, goals,
       CASE WHEN n_scored > 0 THEN goals::DOUBLE / n_scored END AS avg_goals, coalesce(t.teams, 0) AS teams
FROM base b LEFT JOIN teams t ON t.competition IS NOT DISTINCT FROM b.competition
                             AND t.season IS NOT DISTINCT FROM b.season
