-- The pump facts: valid readings, stamped a minute apart by their place among all readings.
WITH pumps AS (
    SELECT *, TIMESTAMP '2024-01-01' + to_minutes(row_number() OVER (ORDER BY line_no) - 1) AS t FROM pump_readings
),
units AS (
    SELECT f.pump_id, min(f.line_no) AS first_seen, min(e.equipment_key) AS known_key
    FROM pump_readings f LEFT JOIN equipment_registry e ON e.pump_id = CAST(f.pump_id AS VARCHAR)
    WHERE f.pump_id IS NOT NULL
    GROUP BY f.pump_id
),
unit_keys AS (
    SELECT pump_id, coalesce(known_key, (SELECT coalesce(max(equipment_key), 0) FROM equipment_registry)
           + row_number() OVER (PARTITION BY known_key IS NULL ORDER BY first_seen)) AS equipment_key
    FROM units
)
SELECT row_number() OVER (ORDER BY line_no) AS measurement_id, equipment_key,
       CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(vibration), vibration, NULL) AS vibration,
       if(isfinite(pressure), pressure, NULL) AS pressure,
       if(isfinite(flow_rate), flow_rate, NULL) AS flow_rate,
       if(isfinite(rpm), rpm, NULL) AS rpm,
       if(isfinite(operational_hours), operational_hours, NULL) AS operational_hours,
       maintenance_flag <> 0 AS is_failing
FROM pumps JOIN unit_keys USING (pump_id)
WHERE maintenance_flag IS NOT NULL
