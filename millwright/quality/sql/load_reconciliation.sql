-- Rows and units per feed and outcome.
WITH timed AS (
    SELECT *, CASE WHEN strftime(try_strptime(read_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = read_at
                    AND length(read_at) = 19 THEN CAST(read_at AS TIMESTAMP) END AS t
    FROM compressor_readings
),
judged AS (
    SELECT 'machine_cycles' AS feed, 'M001' AS unit,
           CASE WHEN (udi IS NOT NULL AND isfinite(air_temperature_k) AND isfinite(process_temperature_k)
                      AND rotational_speed_rpm IS NOT NULL AND isfinite(torque_nm)
                      AND tool_wear_min IS NOT NULL) IS NOT TRUE THEN 'missing_value'
                WHEN length(rtrim(product_type, ' ')) > 1 THEN 'too_long' END AS fault
    FROM machine_cycles
    UNION ALL
    SELECT 'truck_readouts', CAST(vehicle_id AS VARCHAR),
           CASE WHEN vehicle_id IS NULL OR isfinite(time_step) IS NOT TRUE THEN 'missing_value'
                WHEN round(time_step) NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END
    FROM truck_readouts
    UNION ALL
    SELECT 'compressor_readings', compressor_id,
           CASE WHEN t IS NULL THEN 'bad_time' WHEN year(t) NOT BETWEEN 2020 AND 2026 THEN 'outside_calendar' END
    FROM timed
    UNION ALL
    SELECT 'pump_readings', CAST(pump_id AS VARCHAR),
           if(pump_id IS NULL OR maintenance_flag IS NULL, 'missing_value', NULL)
    FROM pump_readings
)
SELECT feed, coalesce(fault, 'accepted') AS outcome, count(*) AS row_count, count(DISTINCT unit) AS equipment_count
FROM judged
GROUP BY ALL
