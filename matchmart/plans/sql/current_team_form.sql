-- requires: fct_team_form
SELECT team, competition, match_at_utc, points_last_5, avg_goals_last_5 FROM fct_team_form WHERE match_number_desc = 1
