-- requires: stg_odds_market_lines
SELECT price_id, odds_event_id, market_id, sportsbook_id, participant_name, odds_price,
       CASE WHEN odds_price < 0 THEN abs(odds_price) / (abs(odds_price) + 100.0)
            WHEN odds_price > 0 THEN 100.0 / (odds_price + 100.0) END::DOUBLE AS implied_prob
FROM stg_odds_market_lines
