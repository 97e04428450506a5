-- requires: typed_matches
WITH r AS (SELECT * FROM typed_matches WHERE match_id IS NOT NULL AND match_at_utc IS NOT NULL),
g AS (
  SELECT match_id, arg_min(match_at_utc, (loaded_at, batch_id)) AS first_kickoff,
         arg_max(match_at_utc, (loaded_at, batch_id)) AS final_kickoff,
         count(DISTINCT match_at_utc) AS kickoffs, bool_or(coalesce(match_status = 'POSTPONED', false)) AS ever_postponed
  FROM r GROUP BY match_id
)
SELECT match_id, first_kickoff, final_kickoff, kickoffs,
       trunc(epoch_us(final_kickoff - first_kickoff)::DOUBLE / 3600000000)::BIGINT AS shift_hours, ever_postponed
FROM g WHERE kickoffs > 1
