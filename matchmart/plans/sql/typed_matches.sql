-- Every raw fixture snapshot with its payload fields typed.
SELECT round(json_extract(data, '$.id')::DECIMAL(38,6))::BIGINT AS match_id,
       json_extract_string(data, '$.utcDate')::TIMESTAMP AS match_at_utc,
       json_extract_string(data, '$.status') AS match_status,
       round(json_extract(data, '$.homeTeam.id')::DECIMAL(38,6))::BIGINT AS home_team_id,
       json_extract_string(data, '$.homeTeam.name') AS home_team_name,
       round(json_extract(data, '$.awayTeam.id')::DECIMAL(38,6))::BIGINT AS away_team_id,
       json_extract_string(data, '$.awayTeam.name') AS away_team_name,
       round(json_extract(data, '$.score.fullTime.home')::DECIMAL(38,6))::BIGINT AS home_score,
       round(json_extract(data, '$.score.fullTime.away')::DECIMAL(38,6))::BIGINT AS away_score,
       competition, batch_id, loaded_at
FROM matches_raw
