-- requires: odds_price_snapshots
WITH c AS (
  SELECT price_id, count(DISTINCT (odds_event_id, market_id, participant_id, line_id, sportsbook_id)) AS variants,
         count(*) AS snapshots
  FROM odds_price_snapshots WHERE price_id IS NOT NULL GROUP BY price_id
)
SELECT price_id, variants, snapshots FROM c WHERE variants > 1
UNION ALL
SELECT NULL, NULL, count(*) FILTER (WHERE price_id IS NULL) FROM odds_price_snapshots
