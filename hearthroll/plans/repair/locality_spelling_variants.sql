-- levenshtein() counts bytes, so the single edit is spelled out: drop one letter from either name, or from both.
WITH names AS (
    SELECT region, locality_name, lower(locality_name) AS folded, count(*) AS n
    FROM cleaned WHERE region IS NOT NULL AND locality_name IS NOT NULL GROUP BY ALL
), shortened AS (
    SELECT *, [left(folded, i) || substr(folded, i + 2) FOR i IN range(length(folded))] AS without FROM names
)
SELECT region, a.locality_name, b.locality_name AS suggested_name, a.n AS name_rows, b.n AS suggested_rows
FROM shortened a JOIN shortened b USING (region)
WHERE b.n > a.n AND (
    list_contains(a.without, b.folded) OR list_contains(b.without, a.folded)
    OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.without, b.without)], true))
QUALIFY row_number() OVER (PARTITION BY region, a.locality_name ORDER BY b.n DESC, b.locality_name) = 1
