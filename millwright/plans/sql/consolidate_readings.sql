-- The unified table after loading the machine, compressor and pump feeds into an empty warehouse.
WITH cycles AS (
    SELECT *, TIMESTAMP '2024-01-01' + to_hours(row_number() OVER (ORDER BY line_no) - 1) AS t FROM machine_cycles
),
timed AS (
    SELECT *, CASE WHEN strftime(try_strptime(read_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = read_at
                    AND length(read_at) = 19 THEN CAST(read_at AS TIMESTAMP) END AS t
    FROM compressor_readings
),
pumps AS (
    SELECT *, TIMESTAMP '2024-01-01' + to_minutes(row_number() OVER (ORDER BY line_no) - 1) AS t FROM pump_readings
),
unit_keys AS (
    SELECT source_no, unit, row_number() OVER (ORDER BY source_no, first_seen) AS equipment_key
    FROM (
        SELECT 1 AS source_no, 'M001' AS unit, 0 AS first_seen
        UNION ALL SELECT 2, compressor_id, min(reading_no) FROM timed GROUP BY compressor_id
        UNION ALL SELECT 3, CAST(pump_id AS VARCHAR), min(line_no) FROM pumps WHERE pump_id IS NOT NULL GROUP BY pump_id
    )
),
unified AS (
    SELECT 1 AS source_no, line_no AS place, 'M001' AS unit, t, 'AI4I' AS source_system,
           air_temperature_k - 273.15 AS temperature_celsius, CAST(rotational_speed_rpm AS DOUBLE) AS rpm, torque_nm,
           CAST(tool_wear_min AS DOUBLE) AS tool_wear_min, machine_failure <> 0 AS failing,
           CASE WHEN twf <> 0 THEN 'TWF' WHEN hdf <> 0 THEN 'HDF' WHEN pwf <> 0 THEN 'PWF'
                WHEN osf <> 0 THEN 'OSF' WHEN rnf <> 0 THEN 'RNF' END AS failure_type
    FROM cycles
    WHERE udi IS NOT NULL AND isfinite(air_temperature_k) AND isfinite(process_temperature_k)
      AND rotational_speed_rpm IS NOT NULL AND isfinite(torque_nm) AND tool_wear_min IS NOT NULL
      AND coalesce(length(rtrim(product_type, ' ')), 0) <= 1
    UNION ALL BY NAME
    SELECT 2 AS source_no, reading_no AS place, compressor_id AS unit, t, 'MetroPT3' AS source_system,
           if(isfinite(oil_temperature), oil_temperature, NULL) AS temperature_celsius,
           if(isfinite(tp2), tp2, NULL) AS pressure_bar,
           if(isfinite(motor_current), motor_current, NULL) AS current_amps, false AS failing
    FROM timed
    WHERE year(t) BETWEEN 2020 AND 2026
    UNION ALL BY NAME
    SELECT 3 AS source_no, line_no AS place, CAST(pump_id AS VARCHAR) AS unit, t, 'Pump' AS source_system,
           if(isfinite(temperature), temperature, NULL) AS temperature_celsius,
           if(isfinite(pressure), pressure, NULL) AS pressure_bar, if(isfinite(rpm), rpm, NULL) AS rpm,
           if(isfinite(vibration), vibration, NULL) AS vibration, maintenance_flag <> 0 AS failing,
           if(failing, 'Pump_Failure', NULL) AS failure_type
    FROM pumps
)
SELECT row_number() OVER (ORDER BY source_no, place) AS measurement_id, equipment_key,
       CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key, source_system,
       temperature_celsius, pressure_bar, rpm, vibration, current_amps, torque_nm, tool_wear_min,
       CAST(failing AS INTEGER) AS label_binary, failure_type
FROM unified JOIN unit_keys USING (source_no, unit)
WHERE failing IS NOT NULL
