-- requires: fct_matches, int_matches_with_odds, stg_odds_events, stg_odds_market_lines
WITH closing AS (
  SELECT odds_event_id, participant_name, avg(odds_price::DOUBLE) AS p
  FROM stg_odds_market_lines WHERE market_id = 1 AND odds_closed_at IS NOT NULL
  GROUP BY odds_event_id, participant_name
), ev AS (
  SELECT e.odds_event_id,
         max(CASE WHEN c.participant_name = e.home_team_name THEN c.p END) AS home_odds,
         max(CASE WHEN c.participant_name = e.away_team_name THEN c.p END) AS away_odds,
         max(CASE WHEN c.participant_name = 'Draw' THEN c.p END) AS draw_odds
  FROM stg_odds_events e JOIN closing c USING (odds_event_id) GROUP BY e.odds_event_id
), rows AS (
  SELECT f.*, ev.home_odds, ev.away_odds, ev.draw_odds,
         (ev.home_odds IS NOT NULL AND ev.away_odds IS NOT NULL AND ev.draw_odds IS NOT NULL) AS complete
  FROM fct_matches f
  LEFT JOIN int_matches_with_odds i ON i.match_id = f.match_id
  LEFT JOIN ev ON ev.odds_event_id = i.odds_event_id
), pred AS (
  SELECT *, CASE WHEN complete THEN
              CASE WHEN home_odds < away_odds AND home_odds < draw_odds THEN 'HOME_WIN'
                   WHEN away_odds < home_odds AND away_odds < draw_odds THEN 'AWAY_WIN' ELSE 'DRAW' END END AS predicted
  FROM rows
)
SELECT match_id, competition, match_date_pl, home_team_name, away_team_name, home_score, away_score,
       result AS actual_result, home_odds, away_odds, draw_odds,
       CASE WHEN home_odds < 0 THEN abs(home_odds) / (abs(home_odds) + 100) WHEN home_odds > 0 THEN 100 / (home_odds + 100) END AS home_implied_prob,
       CASE WHEN away_odds < 0 THEN abs(away_odds) / (abs(away_odds) + 100) WHEN away_odds > 0 THEN 100 / (away_odds + 100) END AS away_implied_prob,
       CASE WHEN draw_odds < 0 THEN abs(draw_odds) / (abs(draw_odds) + 100) WHEN draw_odds > 0 THEN 100 / (draw_odds + 100) END AS draw_implied_prob,
       predicted AS market_predicted_result, predicted = result AS market_correct, complete AS has_complete_odds
FROM pred
