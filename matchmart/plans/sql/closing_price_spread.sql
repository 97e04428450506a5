-- requires: stg_odds_market_lines
WITH q AS (
  SELECT *, CASE WHEN odds_price < 0 THEN abs(odds_price) / (abs(odds_price) + 100.0)
                 ELSE 100.0 / (odds_price + 100.0) END::DOUBLE AS p
  FROM stg_odds_market_lines
  WHERE market_id = 1 AND odds_closed_at IS NOT NULL AND odds_price IS NOT NULL AND odds_price <> 0
)
SELECT odds_event_id, participant_name, count(DISTINCT sportsbook_id) AS books, min(odds_price) AS min_price,
       max(odds_price) AS max_price, max(p) - min(p) AS prob_range
FROM q GROUP BY odds_event_id, participant_name
