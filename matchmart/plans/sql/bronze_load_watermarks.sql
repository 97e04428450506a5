SELECT 'matches' AS feed, max(loaded_at) AS max_loaded_at, max(batch_id) AS max_batch_id,
       count(DISTINCT batch_id) AS batches, count(*) AS row_count FROM matches_raw
UNION ALL SELECT 'teams', max(loaded_at), max(batch_id), count(DISTINCT batch_id), count(*) FROM teams_raw
UNION ALL SELECT 'odds', max(loaded_at), max(batch_id), count(DISTINCT batch_id), count(*) FROM odds_raw
