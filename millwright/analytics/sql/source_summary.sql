-- Readings, feature coverage and failure rate per source.
WITH timed AS (
    SELECT *, CASE WHEN strftime(try_strptime(read_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = read_at
                    AND length(read_at) = 19 THEN CAST(read_at AS TIMESTAMP) END AS t
    FROM compressor_readings
),
unified AS (
    SELECT 'AI4I' AS source_system, air_temperature_k AS temperature, NULL AS pressure,
           CAST(rotational_speed_rpm AS DOUBLE) AS rpm, machine_failure AS flag
    FROM machine_cycles
    WHERE udi IS NOT NULL AND isfinite(air_temperature_k) AND isfinite(process_temperature_k)
      AND rotational_speed_rpm IS NOT NULL AND isfinite(torque_nm) AND tool_wear_min IS NOT NULL
      AND coalesce(length(rtrim(product_type, ' ')), 0) <= 1
    UNION ALL SELECT 'MetroPT3', oil_temperature, tp2, NULL, 0 FROM timed WHERE year(t) BETWEEN 2020 AND 2026
    UNION ALL SELECT 'Pump', temperature, pressure, rpm, maintenance_flag FROM pump_readings WHERE pump_id IS NOT NULL
)
SELECT source_system, count(*) AS row_count, count(*) FILTER (isfinite(temperature)) AS has_temp,
       count(*) FILTER (isfinite(pressure)) AS has_pressure, count(*) FILTER (isfinite(rpm)) AS has_rpm,
       count(*) FILTER (flag <> 0) / count(*) AS failure_rate
FROM unified
WHERE flag IS NOT NULL
GROUP BY source_system
