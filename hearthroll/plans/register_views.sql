-- Views that the plain-SQL statements of all jobs share. DuckDB evaluates only those that are used.
WITH
every_raw_row AS NOT MATERIALIZED (
    SELECT 'houses_raw' AS source_table, * FROM houses_raw
    UNION ALL BY NAME SELECT 'houses_prior' AS source_table, * FROM houses_prior
    UNION ALL BY NAME SELECT 'house_updates' AS source_table, * FROM house_updates
),
every_cleaned_row AS NOT MATERIALIZED (
    SELECT
        source_table, update_id, changed_at, published_at, withdrawn, raw,
        CASE WHEN regexp_full_match(digits[1], '[+-]?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(split_part(digits[1], '.', 1) AS BIGINT) END AS house_id,
        numbers[2] AS latitude,
        numbers[3] AS longitude,
        CASE WHEN trunc(numbers[4]) BETWEEN 1800 AND 2025 THEN TRY_CAST(trunc(numbers[4]) AS INTEGER) END AS maintenance_year,
        numbers[5] AS square,
        TRY_CAST(trunc(numbers[6]) AS INTEGER) AS population,
        nullif(trim(raw.region, ' '), '') AS region,
        nullif(trim(raw.locality_name, ' '), '') AS locality_name,
        nullif(trim(raw.address, ' '), '') AS address,
        nullif(trim(raw.full_address, ' '), '') AS full_address,
        TRY_CAST(trunc(numbers[7]) AS BIGINT) AS communal_service_id,
        nullif(trim(raw.description, ' '), '') AS description
    FROM (
        SELECT
            source_table, update_id, changed_at, published_at, withdrawn, r AS raw,
            [replace(regexp_replace(cell, '[ \t\n\x0b\f\r\x{a0}]', '', 'g'), ',', '.')
             FOR cell IN [house_id, latitude, longitude, maintenance_year, square, population, communal_service_id]] AS digits,
            [CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END
             FOR cell IN digits] AS numbers
        FROM every_raw_row r
    )
),
-- The current export's cleaned rows, each beside its raw form.
traced AS (
    SELECT * EXCLUDE (source_table, update_id, changed_at, published_at, withdrawn),
           trim(concat(raw.house_id, raw.latitude, raw.longitude, raw.maintenance_year, raw.square, raw.population,
                       raw.region, raw.locality_name, raw.address, raw.full_address, raw.communal_service_id,
                       raw.description), ' ') = '' AS is_empty
    FROM every_cleaned_row WHERE source_table = 'houses_raw'
),
cleaned AS (SELECT * EXCLUDE (raw, is_empty) FROM traced),
prior_cleaned AS (
    SELECT * EXCLUDE (source_table, update_id, changed_at, published_at, withdrawn, raw)
    FROM every_cleaned_row WHERE source_table = 'houses_prior'
),
-- One row per numeric cell of the current export.
numeric_cells AS (
    SELECT region,
           unnest(['house_id', 'latitude', 'longitude', 'maintenance_year', 'square', 'population', 'communal_service_id']) AS column_name,
           unnest([raw.house_id, raw.latitude, raw.longitude, raw.maintenance_year, raw.square, raw.population, raw.communal_service_id]) AS raw_value,
           unnest([house_id, latitude, longitude, maintenance_year, square, population, communal_service_id]) AS number
    FROM traced
),
-- The most complete row of each valid id, in each export.
every_house AS NOT MATERIALIZED (
    SELECT * EXCLUDE (update_id, changed_at, published_at, withdrawn, raw)
    FROM every_cleaned_row WHERE house_id >= 0
    QUALIFY row_number() OVER (
        PARTITION BY source_table, house_id
        ORDER BY list_count([latitude, longitude, maintenance_year, square, population, communal_service_id])
                 + list_count([region, locality_name, address, full_address, description]) DESC,
                 latitude, longitude, maintenance_year, square, population, region, locality_name, address,
                 full_address, communal_service_id, description) = 1
),
houses AS (SELECT * EXCLUDE (source_table) FROM every_house WHERE source_table = 'houses_raw'),
prior_houses AS (SELECT * EXCLUDE (source_table) FROM every_house WHERE source_table = 'houses_prior'),
located AS (
    SELECT * FROM houses WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
-- Each update once, cleaned, with its times in UTC.
updates AS (
    SELECT DISTINCT * EXCLUDE (source_table, raw)
           REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at, make_timestamp(epoch_us(published_at)) AS published_at)
    FROM every_cleaned_row WHERE source_table = 'house_updates'
),
usable_updates AS (SELECT * EXCLUDE (published_at) FROM updates WHERE house_id >= 0 AND changed_at IS NOT NULL),
house_states AS (SELECT *, false AS withdrawn FROM houses UNION ALL BY NAME SELECT * FROM usable_updates),
-- The register after all updates.
updated_houses AS (
    SELECT * FROM house_states
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1 AND NOT withdrawn
)
