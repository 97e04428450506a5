-- Newest snapshot of every fixture, typed.
WITH typed AS (
  SELECT round(json_extract(data, '$.id')::DECIMAL(38,6))::BIGINT AS match_id,
         json_extract_string(data, '$.utcDate')::TIMESTAMP AS match_at_utc,
         json_extract_string(data, '$.status') AS match_status,
         round(json_extract(data, '$.homeTeam.id')::DECIMAL(38,6))::BIGINT AS home_team_id,
         json_extract_string(data, '$.homeTeam.name') AS home_team_name,
         round(json_extract(data, '$.awayTeam.id')::DECIMAL(38,6))::BIGINT AS away_team_id,
         json_extract_string(data, '$.awayTeam.name') AS away_team_name,
         round(json_extract(data, '$.score.fullTime.home')::DECIMAL(38,6))::BIGINT AS home_score,
         round(json_extract(data, '$.score.fullTime.away')::DECIMAL(38,6))::BIGINT AS away_score,
         competition, batch_id, loaded_at
  FROM matches_raw
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC, batch_id DESC,
      match_at_utc DESC NULLS LAST, match_status DESC NULLS LAST, home_team_id DESC NULLS LAST,
      home_team_name DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST,
      home_score DESC NULLS LAST, away_score DESC NULLS LAST, competition DESC NULLS LAST) AS rn FROM typed
)
SELECT match_id, match_at_utc, match_status, home_team_id, home_team_name, away_team_id, away_team_name,
       home_score, away_score, competition, batch_id, loaded_at
FROM ranked WHERE rn = 1
