-- One row per odds event: column-wise maxima over all team elements of all snapshots.
WITH teams AS (
  SELECT json_extract_string(data, '$.event_id') AS odds_event_id,
         json_extract_string(data, '$.event_date')::TIMESTAMP AS event_at_utc,
         replace(json_extract_string(data, '$.score.event_status'), 'STATUS_', '') AS match_status,
         round(json_extract(data, '$.score.score_home')::DECIMAL(38,6))::BIGINT AS home_goals,
         round(json_extract(data, '$.score.score_away')::DECIMAL(38,6))::BIGINT AS away_goals,
         json_extract_string(data, '$.score.venue_name') AS venue_name,
         json_extract_string(data, '$.schedule.season_type') AS season_name,
         round(json_extract(data, '$.sport_id')::DECIMAL(38,6))::BIGINT AS sport_id,
         batch_id, loaded_at,
         unnest(json_extract(data, '$.teams[*]')) AS t
  FROM odds_raw
)
SELECT odds_event_id,
       max(event_at_utc) AS event_at_utc,
       max(CASE WHEN json_extract(t, '$.is_home')::BOOLEAN THEN json_extract_string(t, '$.name') END) AS home_team_name,
       max(CASE WHEN json_extract(t, '$.is_away')::BOOLEAN THEN json_extract_string(t, '$.name') END) AS away_team_name,
       max(CASE WHEN json_extract(t, '$.is_home')::BOOLEAN
                THEN round(json_extract(t, '$.team_id')::DECIMAL(38,6))::BIGINT END) AS home_team_odds_id,
       max(CASE WHEN json_extract(t, '$.is_away')::BOOLEAN
                THEN round(json_extract(t, '$.team_id')::DECIMAL(38,6))::BIGINT END) AS away_team_odds_id,
       max(match_status) AS match_status, max(home_goals) AS home_goals, max(away_goals) AS away_goals,
       max(venue_name) AS venue_name, max(season_name) AS season_name, max(sport_id) AS sport_id,
       max(batch_id) AS batch_id, max(loaded_at) AS loaded_at
FROM teams GROUP BY odds_event_id
