-- requires: typed_matches
WITH r AS (
  SELECT match_id, loaded_at, batch_id, home_score AS h, away_score AS a,
         lag(home_score) OVER w AS ph, lag(away_score) OVER w AS pa
  FROM typed_matches
  WHERE match_status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL AND match_id IS NOT NULL
  WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at, batch_id)
)
SELECT match_id, arg_min(h, (loaded_at, batch_id)) AS first_home, arg_min(a, (loaded_at, batch_id)) AS first_away,
       arg_max(h, (loaded_at, batch_id)) AS final_home, arg_max(a, (loaded_at, batch_id)) AS final_away,
       count(DISTINCT (h, a)) AS versions,
       max(CASE WHEN ph IS NOT NULL AND (ph <> h OR pa <> a) THEN loaded_at END) AS corrected_at
FROM r GROUP BY match_id HAVING count(DISTINCT (h, a)) > 1
