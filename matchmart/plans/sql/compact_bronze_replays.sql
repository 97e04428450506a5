SELECT DISTINCT 'matches' AS feed, batch_id, competition, NULL::VARCHAR AS sport, NULL::DATE AS event_date, loaded_at, data
FROM matches_raw
UNION ALL
SELECT DISTINCT 'teams', batch_id, competition, NULL::VARCHAR, NULL::DATE, loaded_at, data FROM teams_raw
UNION ALL
SELECT DISTINCT 'odds', batch_id, NULL::VARCHAR, sport, event_date, loaded_at, data FROM odds_raw
