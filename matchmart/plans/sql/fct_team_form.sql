-- requires: fct_team_match_stats
SELECT team, competition, match_at_utc, match_result, points,
       sum(points) OVER w5 AS points_last_5,
       avg(goals_for::DOUBLE) OVER w5 AS avg_goals_last_5,
       (count(*) OVER (PARTITION BY team, competition)
        - row_number() OVER (PARTITION BY team, competition ORDER BY match_at_utc ASC NULLS LAST, match_id) + 1)
        AS match_number_desc
FROM fct_team_match_stats
WINDOW w5 AS (PARTITION BY team, competition ORDER BY match_at_utc ASC NULLS LAST, match_id
              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
