-- requires: fct_match_vs_odds
WITH d AS (
  SELECT DISTINCT * FROM fct_match_vs_odds
  WHERE has_complete_odds AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT competition, count(*) AS predictions, count(*) FILTER (WHERE market_correct) AS correct,
       (count(*) FILTER (WHERE market_correct))::DOUBLE / count(*) AS accuracy,
       count(*) FILTER (WHERE market_predicted_result = 'DRAW') AS draws_predicted
FROM d GROUP BY competition
