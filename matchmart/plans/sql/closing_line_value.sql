-- requires: odds_price_snapshots
WITH r AS (SELECT * FROM odds_price_snapshots WHERE market_id = 1 AND odds_price IS NOT NULL),
g AS (
  SELECT odds_event_id, participant_name_raw, sportsbook_id,
         arg_min(odds_price, (loaded_at, batch_id, odds_price)) AS opening_price,
         arg_max(odds_price, (loaded_at, batch_id, odds_price)) FILTER (WHERE odds_closed_at IS NOT NULL) AS closing_price,
         count(*) AS snapshots
  FROM r GROUP BY ALL
), p AS (
  SELECT *,
         CASE WHEN opening_price < 0 THEN abs(opening_price) / (abs(opening_price) + 100.0)
              WHEN opening_price > 0 THEN 100.0 / (opening_price + 100.0) END::DOUBLE AS opening_prob,
         CASE WHEN closing_price < 0 THEN abs(closing_price) / (abs(closing_price) + 100.0)
              WHEN closing_price > 0 THEN 100.0 / (closing_price + 100.0) END::DOUBLE AS closing_prob
  FROM g
)
SELECT odds_event_id, participant_name_raw, sportsbook_id, opening_price, closing_price, opening_prob, closing_prob,
       closing_prob - opening_prob AS prob_shift, snapshots
FROM p
