-- Every raw team snapshot with its payload fields typed.
SELECT round(json_extract(data, '$.id')::DECIMAL(38,6))::BIGINT AS team_id,
       json_extract_string(data, '$.name') AS team_name,
       json_extract_string(data, '$.shortName') AS short_name,
       json_extract_string(data, '$.tla') AS tla,
       json_extract_string(data, '$.area.name') AS country,
       competition, batch_id, loaded_at
FROM teams_raw
