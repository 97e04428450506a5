SELECT * FROM matches_raw
WHERE loaded_at >= (SELECT max(loaded_at) FROM matches_raw
                    WHERE batch_id < (SELECT max(batch_id) FROM matches_raw))
