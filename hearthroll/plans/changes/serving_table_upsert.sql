SELECT * EXCLUDE (withdrawn, changed_at, update_id), maintenance_year // 10 * 10 AS decade, update_id FROM updated_houses
