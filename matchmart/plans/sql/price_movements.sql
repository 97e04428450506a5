-- requires: odds_price_snapshots
WITH r AS (SELECT * FROM odds_price_snapshots WHERE price_id IS NOT NULL AND odds_price IS NOT NULL),
b AS (
  SELECT price_id, batch_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS loaded_at, arg_max(odds_price, loaded_at) AS bp,
         min(odds_price) AS lo, max(odds_price) AS hi, arg_min(odds_price, loaded_at) AS fp
  FROM r GROUP BY price_id, batch_id
), s AS (
  SELECT *, lag(bp) OVER (PARTITION BY price_id ORDER BY loaded_at, batch_id) AS prev FROM b
)
SELECT price_id, arg_min(fp, (first_loaded_at, batch_id)) AS opening_price, arg_max(bp, (loaded_at, batch_id)) AS latest_price,
       min(lo) AS min_price, max(hi) AS max_price, count(*) AS batches,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> bp) AS changes
FROM s GROUP BY price_id
