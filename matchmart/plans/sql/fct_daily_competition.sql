-- requires: fct_matches
SELECT match_date_pl, competition, count(*) AS matches_count, avg((home_score + away_score)::DOUBLE) AS avg_goals
FROM fct_matches GROUP BY match_date_pl, competition
