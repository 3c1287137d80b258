-- The history's rows and key ranges per source and year.
SELECT source_system, time_key // 1000000 AS key_year, count(*) AS row_count,
       count(*) FILTER (label_binary = 1) AS failure_rows, min(time_key) AS min_time_key, max(time_key) AS max_time_key,
       min(equipment_key) AS min_equipment_key, max(equipment_key) AS max_equipment_key
FROM sensor_history
GROUP BY ALL
