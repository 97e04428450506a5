-- requires: fct_match_vs_odds
WITH d AS (
  SELECT DISTINCT * FROM fct_match_vs_odds
  WHERE has_complete_odds AND home_score IS NOT NULL AND away_score IS NOT NULL AND market_correct = false
), f AS (
  SELECT *, CASE market_predicted_result WHEN 'HOME_WIN' THEN home_implied_prob WHEN 'AWAY_WIN' THEN away_implied_prob
                 WHEN 'DRAW' THEN draw_implied_prob END AS favourite_prob
  FROM d
)
SELECT (row_number() OVER (ORDER BY favourite_prob DESC, match_id, home_odds))::INTEGER AS rank, match_id, competition,
       match_date_pl, home_team_name, away_team_name, market_predicted_result, actual_result, favourite_prob
FROM f WHERE favourite_prob IS NOT NULL
ORDER BY favourite_prob DESC, match_id, home_odds LIMIT 50
