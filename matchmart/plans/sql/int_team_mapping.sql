SELECT football_api_name, odds_api_name FROM map_teams
