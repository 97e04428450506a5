-- requires: price_entries
-- Newest snapshot of every price, with the repaired participant name.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY price_id ORDER BY loaded_at DESC, batch_id DESC,
      odds_event_id DESC NULLS LAST, event_at_utc DESC NULLS LAST, market_id DESC NULLS LAST,
      market_name DESC NULLS LAST, market_description DESC NULLS LAST, participant_id DESC NULLS LAST,
      participant_name_raw DESC NULLS LAST, participant_type DESC NULLS LAST, line_id DESC NULLS LAST,
      line_value DESC NULLS LAST, sportsbook_id DESC NULLS LAST, odds_price DESC NULLS LAST,
      price_delta DESC NULLS LAST, is_main_line DESC NULLS LAST, odds_updated_at DESC NULLS LAST,
      odds_closed_at DESC NULLS LAST) AS rn
  FROM price_entries
)
SELECT r.odds_event_id, r.event_at_utc, r.market_id, r.market_name, r.market_description, r.participant_id,
       r.participant_name_raw,
       nullif(coalesce(mp.participant_name_clean, r.participant_name_raw), '') AS participant_name,
       r.participant_type, r.line_id, r.line_value, r.sportsbook_id, r.price_id, r.odds_price, r.price_delta,
       r.is_main_line, r.odds_updated_at, r.odds_closed_at, r.batch_id, r.loaded_at
FROM ranked r LEFT JOIN map_participants mp ON mp.participant_name_raw = r.participant_name_raw
WHERE r.rn = 1
