SELECT 'matches' AS feed, batch_id,
       '{"competition":' || to_json(competition) || ',"batch_id":' || to_json(batch_id)
       || ',"source":"football_api","match":' || data || '}' AS line
FROM matches_raw
UNION ALL
SELECT 'teams', batch_id,
       '{"competition":' || to_json(competition) || ',"batch_id":' || to_json(batch_id)
       || ',"source":"football_api","team":' || data || '}'
FROM teams_raw
UNION ALL
SELECT 'odds', batch_id,
       '{"sport":' || to_json(sport) || ',"event_date":"' || strftime(event_date, '%Y-%m-%d') || '","batch_id":'
       || to_json(batch_id) || ',"source":"odds_api","event":' || data || '}'
FROM odds_raw
