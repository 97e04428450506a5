-- requires: stg_odds_market_lines
WITH q AS (
  SELECT *, CASE WHEN odds_price < 0 THEN abs(odds_price) / (abs(odds_price) + 100.0)
                 ELSE 100.0 / (odds_price + 100.0) END AS p
  FROM stg_odds_market_lines WHERE market_id = 1 AND odds_price IS NOT NULL AND odds_price <> 0
)
SELECT odds_event_id, sportsbook_id, count(*) AS outcomes, sum(p)::DOUBLE AS book_sum, sum(p)::DOUBLE - 1 AS margin,
       bool_and(odds_closed_at IS NOT NULL) AS all_closed
FROM q GROUP BY odds_event_id, sportsbook_id
