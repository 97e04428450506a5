-- requires: stg_matches
SELECT s.*, coalesce(h.odds_api_name, s.home_team_name) AS home_team_norm,
       coalesce(a.odds_api_name, s.away_team_name) AS away_team_norm
FROM stg_matches s
LEFT JOIN map_teams h ON h.football_api_name = s.home_team_name
LEFT JOIN map_teams a ON a.football_api_name = s.away_team_name
