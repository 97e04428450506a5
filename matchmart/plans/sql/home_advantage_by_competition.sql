-- requires: stg_matches
WITH m AS (
  SELECT *, (year(match_at_utc) - CASE WHEN month(match_at_utc) >= 7 THEN 0 ELSE 1 END)::INTEGER AS season
  FROM stg_matches WHERE match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT competition, season, count(*) AS matches, count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins,
       (count(*) FILTER (WHERE home_score > away_score))::DOUBLE / count(*) AS home_win_share,
       avg(home_score::DOUBLE) AS avg_home_goals, avg(away_score::DOUBLE) AS avg_away_goals
FROM m GROUP BY competition, season
