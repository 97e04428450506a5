WITH c AS (
  SELECT 'matches' AS feed, batch_id, count(*) AS n FROM matches_raw GROUP BY batch_id, competition, loaded_at, data
  UNION ALL
  SELECT 'teams', batch_id, count(*) FROM teams_raw GROUP BY batch_id, competition, loaded_at, data
  UNION ALL
  SELECT 'odds', batch_id, count(*) FROM odds_raw GROUP BY batch_id, sport, event_date, loaded_at, data
)
SELECT feed, batch_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, max(n) AS copies
FROM c GROUP BY feed, batch_id HAVING max(n) > 1
