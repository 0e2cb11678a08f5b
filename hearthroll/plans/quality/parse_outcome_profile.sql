SELECT region, column_name,
       count(*) FILTER (digits = '') AS blank,
       count(*) FILTER (digits <> '' AND NOT fits) AS unreadable,
       count(*) FILTER (fits AND number IS NULL) AS out_of_range,
       count(number) AS usable
FROM (
    SELECT *, replace(regexp_replace(coalesce(raw_value, ''), '[ \t\n\x0b\f\r\x{a0}]', '', 'g'), ',', '.') AS digits,
           CASE WHEN column_name = 'house_id' THEN regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]*)?')
                ELSE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') END AS fits
    FROM numeric_cells
)
GROUP BY ALL
