-- requires: fct_match_vs_odds
WITH d AS (
  SELECT DISTINCT * FROM fct_match_vs_odds
  WHERE has_complete_odds AND home_score IS NOT NULL AND away_score IS NOT NULL
), o AS (
  SELECT actual_result, 'HOME_WIN' AS outcome, home_implied_prob AS p FROM d
  UNION ALL SELECT actual_result, 'AWAY_WIN', away_implied_prob FROM d
  UNION ALL SELECT actual_result, 'DRAW', draw_implied_prob FROM d
)
SELECT least(floor(p * 10) / 10, 0.9)::DOUBLE AS band, count(*) AS outcomes,
       count(*) FILTER (WHERE actual_result = outcome) AS hits, avg(p) AS mean_prob,
       (count(*) FILTER (WHERE actual_result = outcome))::DOUBLE / count(*) AS hit_rate
FROM o WHERE p IS NOT NULL GROUP BY 1
