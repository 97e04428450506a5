-- requires: stg_odds_market_lines
WITH q AS (
  SELECT *, CASE WHEN odds_price > 0 THEN 1 + odds_price / 100.0 ELSE 1 + 100.0 / abs(odds_price) END::DOUBLE AS d
  FROM stg_odds_market_lines WHERE market_id = 1 AND odds_price IS NOT NULL AND odds_price <> 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY odds_event_id, participant_name ORDER BY d DESC, sportsbook_id) AS rn,
         count(DISTINCT sportsbook_id) OVER (PARTITION BY odds_event_id, participant_name) AS books
  FROM q
)
SELECT odds_event_id, participant_name, odds_price AS best_price, d AS best_decimal, sportsbook_id AS best_book, books
FROM r WHERE rn = 1
