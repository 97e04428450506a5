WITH p AS (
  SELECT request_id, page, feed, competition,
         CASE feed WHEN 'matches' THEN json_extract(body, '$.matches[*]') WHEN 'teams' THEN json_extract(body, '$.teams[*]') END AS items
  FROM api_pages WHERE status_code = 200
)
SELECT request_id, page, generate_subscripts(items, 1)::BIGINT AS item_no, feed, competition,
       'football_api' AS source, unnest(items)::VARCHAR AS record
FROM p
