-- requires: typed_matches
SELECT DISTINCT match_id, batch_id, match_at_utc, loaded_at, match_status, home_score, away_score,
       trunc(epoch_us(loaded_at - match_at_utc)::DOUBLE / 3600000000)::BIGINT AS lag_hours
FROM typed_matches
WHERE match_id IS NOT NULL AND match_at_utc IS NOT NULL AND epoch_us(loaded_at - match_at_utc) > 2 * 86400000000
