-- requires: fct_matches
SELECT match_id, count(*) AS occurrences FROM fct_matches GROUP BY match_id HAVING count(*) > 1
