-- requires: stg_matches
WITH m AS (
  SELECT * FROM stg_matches WHERE match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL
), t AS (
  SELECT home_team_id AS team_id, match_at_utc, match_id, 'HOME' AS side, home_score AS gf, away_score AS ga FROM m
  UNION ALL SELECT away_team_id, match_at_utc, match_id, 'AWAY', away_score, home_score FROM m
), s AS (
  SELECT team_id,
         date_diff('minute', lag(match_at_utc) OVER (PARTITION BY team_id ORDER BY match_at_utc, match_id, side),
                   match_at_utc) / 60.0 / 24.0 AS rest_days,
         CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points
  FROM t WHERE team_id IS NOT NULL
)
SELECT team_id, count(*) AS matches, avg(rest_days)::DOUBLE AS avg_rest_days, min(rest_days)::DOUBLE AS min_rest_days,
       count(*) FILTER (WHERE rest_days < 4) AS short_rest_matches,
       avg(CASE WHEN rest_days < 4 THEN points::DOUBLE END) AS points_after_short_rest,
       avg(CASE WHEN rest_days >= 4 THEN points::DOUBLE END) AS points_after_longer_rest
FROM s GROUP BY team_id
