-- requires: odds_price_snapshots, stg_odds_events
WITH j AS (
  SELECT s.*, e.event_at_utc AS kickoff
  FROM odds_price_snapshots s JOIN stg_odds_events e USING (odds_event_id)
  WHERE s.price_id IS NOT NULL AND e.event_at_utc IS NOT NULL AND s.loaded_at <= e.event_at_utc
), r AS (
  SELECT *, row_number() OVER (PARTITION BY price_id ORDER BY loaded_at DESC) AS rn FROM j
)
SELECT price_id, odds_event_id, market_id, participant_name_raw, sportsbook_id, odds_price,
       loaded_at AS snapshot_loaded_at, kickoff
FROM r WHERE rn = 1
