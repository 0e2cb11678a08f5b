SELECT update_id,
       CASE WHEN house_id IS NULL OR house_id < 0 THEN 'invalid_id' WHEN changed_at IS NULL THEN 'no_time' ELSE 'accepted' END AS outcome,
       * EXCLUDE (update_id, published_at)
FROM updates
