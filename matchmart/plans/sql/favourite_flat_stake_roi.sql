-- requires: fct_match_vs_odds
WITH d AS (
  SELECT DISTINCT * FROM fct_match_vs_odds
  WHERE market_predicted_result IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
), b AS (
  SELECT competition, market_correct,
         CASE market_predicted_result WHEN 'HOME_WIN' THEN home_odds WHEN 'AWAY_WIN' THEN away_odds
                                      ELSE draw_odds END AS o
  FROM d
), p AS (
  SELECT *, CASE WHEN market_correct THEN CASE WHEN o > 0 THEN o / 100 ELSE 100 / abs(o) END ELSE -1.0 END AS profit
  FROM b WHERE o <> 0
)
SELECT competition, count(*) AS bets, count(*) FILTER (WHERE market_correct) AS wins, sum(profit)::DOUBLE AS profit,
       sum(profit)::DOUBLE / count(*) AS roi
FROM p GROUP BY competition
