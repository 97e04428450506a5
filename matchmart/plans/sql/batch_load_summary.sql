SELECT 'matches' AS feed, batch_id, count(*) AS rows,
       count(DISTINCT round(json_extract(data, '$.id')::DECIMAL(38,6))) AS entities,
       count(DISTINCT competition) AS groups, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM matches_raw GROUP BY batch_id
UNION ALL
SELECT 'teams', batch_id, count(*),
       count(DISTINCT CASE WHEN json_extract(data, '$.id') IS NOT NULL AND json_type(data, '$.id') <> 'NULL'
                           THEN (round(json_extract(data, '$.id')::DECIMAL(38,6)), competition) END),
       count(DISTINCT competition), min(loaded_at), max(loaded_at)
FROM teams_raw GROUP BY batch_id
UNION ALL
SELECT 'odds', batch_id, count(*), count(DISTINCT json_extract_string(data, '$.event_id')),
       count(DISTINCT sport), min(loaded_at), max(loaded_at)
FROM odds_raw GROUP BY batch_id
