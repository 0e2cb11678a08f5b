SELECT month_end, region, count(*) AS houses, sum(square) AS total_square, sum(population)::BIGINT AS residents
FROM (
    SELECT * FROM (SELECT *, last_day(make_date(2025, unnest(range(1, 7)), 1)) AS month_end FROM house_states)
    WHERE changed_at IS NULL OR changed_at::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY house_id, month_end ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
WHERE NOT withdrawn GROUP BY ALL
