-- Every sportsbook price entry of every raw odds row with all fields typed.
WITH m AS (
  SELECT json_extract_string(data, '$.event_id') AS odds_event_id,
         json_extract_string(data, '$.event_date')::TIMESTAMP AS event_at_utc,
         json_extract_string(data, '$.score.event_status') AS event_status,
         batch_id, event_date, loaded_at, unnest(json_extract(data, '$.markets[*]')) AS m
  FROM odds_raw
), p AS (
  SELECT * EXCLUDE (m), round(json_extract(m, '$.market_id')::DECIMAL(38,6))::BIGINT AS market_id,
         json_extract_string(m, '$.name') AS market_name,
         json_extract_string(m, '$.market_description') AS market_description,
         unnest(json_extract(m, '$.participants[*]')) AS p
  FROM m
), l AS (
  SELECT * EXCLUDE (p), round(json_extract(p, '$.id')::DECIMAL(38,6))::BIGINT AS participant_id,
         json_extract_string(p, '$.name') AS participant_name_raw,
         json_extract_string(p, '$.type') AS participant_type,
         unnest(json_extract(p, '$.lines[*]')) AS l
  FROM p
), k AS (
  SELECT * EXCLUDE (l), json_extract_string(l, '$.id') AS line_id, json_extract_string(l, '$.value') AS line_value,
         json_extract(l, '$.prices') AS prices, unnest(json_keys(json_extract(l, '$.prices'))) AS book
  FROM l
)
SELECT * EXCLUDE (prices, book, v),
       json_extract_string(v, '$.id') AS price_id,
       round(json_extract(v, '$.price')::DECIMAL(38,6))::BIGINT AS odds_price,
       round(json_extract(v, '$.price_delta')::DECIMAL(38,6))::BIGINT AS price_delta,
       json_extract(v, '$.is_main_line')::BOOLEAN AS is_main_line,
       json_extract_string(v, '$.updated_at')::TIMESTAMP AS odds_updated_at,
       json_extract_string(v, '$.closed_at')::TIMESTAMP AS odds_closed_at
FROM (SELECT *, book::BIGINT AS sportsbook_id, json_extract(prices, '$."' || book || '"') AS v FROM k)
