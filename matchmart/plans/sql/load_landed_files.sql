WITH l AS (
  SELECT *, regexp_extract(file_name, '^(?:.*/)?landing/([^/]+)/', 1) AS feed,
         CASE WHEN json_valid(line) THEN line END AS j
  FROM landing_lines WHERE NOT regexp_full_match(line, '\s*')
), bad AS (
  SELECT DISTINCT file_name FROM l WHERE NOT coalesce(json_type(j) = 'OBJECT', false)
)
SELECT feed, file_name, line_no, json_extract_string(j, '$.batch_id') AS batch_id,
       CASE WHEN feed IN ('matches', 'teams') THEN json_extract_string(j, '$.competition') END AS competition,
       CASE WHEN feed = 'odds' THEN json_extract_string(j, '$.sport') END AS sport,
       CASE WHEN feed = 'odds' THEN json_extract_string(j, '$.event_date')::DATE END AS event_date,
       landed_at AS loaded_at,
       (CASE feed WHEN 'matches' THEN json_extract(j, '$.match') WHEN 'teams' THEN json_extract(j, '$.team')
                  ELSE json_extract(j, '$.event') END)::VARCHAR AS data
FROM l WHERE file_name NOT IN (SELECT file_name FROM bad) AND feed IN ('matches', 'teams', 'odds')
