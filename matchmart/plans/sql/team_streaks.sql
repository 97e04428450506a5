-- requires: stg_matches
WITH m AS (
  SELECT * FROM stg_matches WHERE match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL
), t AS (
  SELECT home_team_id AS team_id, match_at_utc, match_id, 'HOME' AS side, home_score AS gf, away_score AS ga FROM m
  UNION ALL
  SELECT away_team_id, match_at_utc, match_id, 'AWAY', away_score, home_score FROM m
), s AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_at_utc, match_id, side) AS n
  FROM t WHERE team_id IS NOT NULL
), runs AS (
  SELECT *,
         n - coalesce(max(CASE WHEN NOT gf > ga THEN n END) OVER (PARTITION BY team_id ORDER BY n
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS win_run,
         n - coalesce(max(CASE WHEN gf < ga THEN n END) OVER (PARTITION BY team_id ORDER BY n
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS unbeaten_run
  FROM s
)
SELECT team_id, count(*) AS matches, max(win_run)::BIGINT AS longest_win_run,
       max(unbeaten_run)::BIGINT AS longest_unbeaten_run, arg_max(unbeaten_run, n)::BIGINT AS current_unbeaten_run,
       max(match_at_utc) AS last_match_at
FROM runs GROUP BY team_id
