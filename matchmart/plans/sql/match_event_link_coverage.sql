-- requires: stg_matches, int_matches_with_odds
WITH l AS (SELECT match_id, count(odds_event_id) AS links FROM int_matches_with_odds GROUP BY match_id),
m AS (
  SELECT s.match_id, s.competition, coalesce(l.links, 0) AS links
  FROM stg_matches s LEFT JOIN l ON l.match_id IS NOT DISTINCT FROM s.match_id
)
SELECT competition, count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE links = 0) AS unlinked,
       count(*) FILTER (WHERE links = 1) AS linked_once, count(*) FILTER (WHERE links > 1) AS linked_many,
       coalesce(sum(CASE WHEN links > 1 THEN links - 1 ELSE 0 END), 0)::BIGINT AS extra_rows
FROM m GROUP BY competition
