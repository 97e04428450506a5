-- Newest snapshot of every team within every competition, typed.
WITH typed AS (
  SELECT round(json_extract(data, '$.id')::DECIMAL(38,6))::BIGINT AS team_id,
         json_extract_string(data, '$.name') AS team_name,
         json_extract_string(data, '$.shortName') AS short_name,
         json_extract_string(data, '$.tla') AS tla,
         json_extract_string(data, '$.area.name') AS country,
         competition, batch_id, loaded_at
  FROM teams_raw
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY competition, team_id ORDER BY loaded_at DESC, batch_id DESC,
      team_name DESC NULLS LAST, short_name DESC NULLS LAST, tla DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM typed
)
SELECT team_id, team_name, short_name, tla, country, competition, batch_id, loaded_at FROM ranked WHERE rn = 1
