-- requires: stg_odds_market_lines
SELECT sportsbook_id, count(DISTINCT odds_event_id) AS events, count(DISTINCT market_id) AS markets,
       count(*) AS prices, count(*) FILTER (WHERE odds_closed_at IS NOT NULL) AS closed_prices,
       count(*) FILTER (WHERE is_main_line) AS main_lines
FROM stg_odds_market_lines GROUP BY sportsbook_id
