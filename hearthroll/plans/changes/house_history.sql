WITH steps AS (
    SELECT house_id, changed_at,
           CASE WHEN NOT withdrawn THEN struct_pack(latitude, longitude, maintenance_year, square, population, region,
                locality_name, address, full_address, communal_service_id, description) END AS state
    FROM house_states QUALIFY row_number() OVER (PARTITION BY house_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY house_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT house_id, (count(state) OVER in_time)::INTEGER AS version, changed_at AS valid_from,
           lead(changed_at) OVER in_time AS valid_to, state
    FROM changes WINDOW in_time AS (PARTITION BY house_id ORDER BY changed_at NULLS FIRST)
)
SELECT * EXCLUDE (state), state.* FROM periods WHERE state IS NOT NULL
