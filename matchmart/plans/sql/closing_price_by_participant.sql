-- requires: stg_odds_market_lines
SELECT odds_event_id, participant_name, avg(odds_price::DOUBLE) AS avg_closing_price, count(odds_price) AS prices,
       count(DISTINCT sportsbook_id) AS books
FROM stg_odds_market_lines WHERE market_id = 1 AND odds_closed_at IS NOT NULL
GROUP BY odds_event_id, participant_name
