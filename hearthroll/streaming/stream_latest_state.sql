SELECT house_id, update_id, changed_at, min(changed_at) OVER (PARTITION BY house_id) AS first_changed_at,
       * EXCLUDE (house_id, update_id, changed_at)
FROM usable_updates QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, update_id DESC) = 1
