SELECT column_name, raw_value,
       replace(regexp_replace(nullif(trim(raw_value, ' '), ''), '[ \t\n\x0b\f\r\x{a0}]', '', 'g'), ',', '.') AS value
FROM numeric_cells
