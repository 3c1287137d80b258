-- Every truck with its rows in the feed and among the first 500.
SELECT vehicle_id, row_number() OVER (ORDER BY min(line_no)) AS equipment_key, count(*) AS total_rows,
       count(*) FILTER (row_no <= 500 AND isfinite(time_step)
                        AND round(time_step) BETWEEN -2147483648 AND 2147483647) AS loaded_rows
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS row_no FROM truck_readouts)
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
