-- requires: typed_matches
WITH s AS (
  SELECT DISTINCT match_id, batch_id, loaded_at, match_status AS status FROM typed_matches WHERE match_id IS NOT NULL
), q AS (
  SELECT *, lag(status) OVER w AS previous_status, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at, batch_id)
)
SELECT match_id, batch_id, loaded_at, status, previous_status FROM q
WHERE n = 1 OR status IS DISTINCT FROM previous_status
