-- requires: stg_teams
SELECT DISTINCT team_id, team_name, short_name, tla, country FROM stg_teams
