-- requires: current_team_form
SELECT competition, team, points_last_5,
       (rank() OVER (PARTITION BY competition ORDER BY points_last_5 DESC))::INTEGER AS form_rank,
       (dense_rank() OVER (PARTITION BY competition ORDER BY points_last_5 DESC))::INTEGER AS dense_rank
FROM current_team_form WHERE team IS NOT NULL
