WITH c AS (
  SELECT json_extract_string(data, '$.event_id') AS odds_event_id, count(*) AS rows FROM odds_raw GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY rows DESC, odds_event_id ASC NULLS LAST))::INTEGER AS rank, odds_event_id, rows,
       rows::DOUBLE / (SELECT count(*) FROM odds_raw) AS share
FROM c ORDER BY rows DESC, odds_event_id ASC NULLS LAST LIMIT 20
