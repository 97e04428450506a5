-- requires: typed_teams
WITH s AS (
  SELECT DISTINCT competition, team_id, team_name, short_name, tla, country, loaded_at
  FROM typed_teams WHERE team_id IS NOT NULL
), q AS (
  SELECT *, lag(team_name) OVER w AS p1, lag(short_name) OVER w AS p2, lag(tla) OVER w AS p3,
         lag(country) OVER w AS p4, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY competition, team_id ORDER BY loaded_at)
), v AS (
  SELECT competition, team_id, team_name, short_name, tla, country, loaded_at AS valid_from FROM q
  WHERE n = 1 OR team_name IS DISTINCT FROM p1 OR short_name IS DISTINCT FROM p2 OR tla IS DISTINCT FROM p3
     OR country IS DISTINCT FROM p4
)
SELECT *, lead(valid_from) OVER (PARTITION BY competition, team_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY competition, team_id ORDER BY valid_from) IS NULL AS is_current
FROM v
