-- The keys in the history that name no registered unit or no calendar hour.
SELECT 'equipment_key' AS column_name, equipment_key AS missing_key,
       count(*) AS row_count, min(measurement_id) AS first_measurement_id
FROM sensor_history ANTI JOIN equipment_registry USING (equipment_key)
WHERE equipment_key IS NOT NULL
GROUP BY equipment_key
UNION ALL
SELECT 'time_key', time_key, count(*), min(measurement_id)
FROM sensor_history
WHERE time_key NOT IN (SELECT CAST(strftime(t, '%Y%m%d%H') AS BIGINT)
                       FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) hours(t))
GROUP BY time_key
