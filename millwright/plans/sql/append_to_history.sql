-- The rows that the pump feed adds to the history.
WITH pumps AS (
    SELECT *, TIMESTAMP '2024-01-01' + to_minutes(row_number() OVER (ORDER BY line_no) - 1) AS t FROM pump_readings
),
known AS (SELECT pump_id, min(equipment_key) AS equipment_key FROM equipment_registry GROUP BY pump_id)
SELECT (SELECT coalesce(max(measurement_id), 0) FROM sensor_history)
           + row_number() OVER (ORDER BY line_no) AS measurement_id,
       equipment_key, CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key, 'Pump' AS source_system,
       if(isfinite(temperature), temperature, NULL) AS temperature_celsius,
       if(isfinite(pressure), pressure, NULL) AS pressure_bar,
       if(isfinite(rpm), rpm, NULL) AS rpm,
       if(isfinite(vibration), vibration, NULL) AS vibration,
       CAST(NULL AS DOUBLE) AS current_amps, CAST(NULL AS DOUBLE) AS torque_nm, CAST(NULL AS DOUBLE) AS tool_wear_min,
       CAST(maintenance_flag <> 0 AS INTEGER) AS label_binary,
       if(maintenance_flag <> 0, 'Pump_Failure', NULL) AS failure_type, TIMESTAMP '2027-01-01' AS ingested_at
FROM pumps JOIN known ON known.pump_id = CAST(pumps.pump_id AS VARCHAR)
WHERE maintenance_flag IS NOT NULL
