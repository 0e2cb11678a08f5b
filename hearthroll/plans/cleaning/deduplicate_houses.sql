SELECT * FROM houses JOIN (SELECT house_id, count(*) AS source_rows FROM cleaned GROUP BY ALL) USING (house_id)
