-- requires: price_entries
SELECT odds_event_id, market_id, participant_id, participant_name_raw, participant_type, line_id, line_value,
       sportsbook_id, price_id, odds_price, price_delta, is_main_line, odds_updated_at, odds_closed_at,
       event_status, batch_id, event_date, loaded_at
FROM price_entries
