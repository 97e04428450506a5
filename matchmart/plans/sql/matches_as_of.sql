-- requires: typed_matches
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC, batch_id DESC,
      match_at_utc DESC NULLS LAST, match_status DESC NULLS LAST, home_team_id DESC NULLS LAST,
      home_team_name DESC NULLS LAST, away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST,
      home_score DESC NULLS LAST, away_score DESC NULLS LAST, competition DESC NULLS LAST) AS rn
  FROM typed_matches WHERE loaded_at <= TIMESTAMP '2024-12-31 00:00:00'
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
