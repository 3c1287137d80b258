-- The missing values in required columns.
WITH cells AS (
    SELECT 'sensor_history' AS table_name, measurement_id AS row_id,
           unnest(['equipment_key', 'time_key', 'source_system', 'label_binary']) AS column_name,
           unnest([equipment_key, time_key, length(source_system), label_binary]::DOUBLE[]) AS v
    FROM sensor_history
    UNION ALL
    SELECT 'equipment_registry', equipment_key, 'source_system', length(source_system) FROM equipment_registry
    UNION ALL
    SELECT 'machine_cycles', line_no,
           unnest(['udi', 'air_temperature_k', 'process_temperature_k',
                   'rotational_speed_rpm', 'torque_nm', 'tool_wear_min']),
           unnest([udi, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, tool_wear_min])
    FROM machine_cycles
    UNION ALL
    SELECT 'pump_readings', line_no, unnest(['pump_id', 'maintenance_flag']), unnest([pump_id, maintenance_flag])
    FROM pump_readings
    UNION ALL
    SELECT 'truck_readouts', line_no, unnest(['vehicle_id', 'time_step']), unnest([vehicle_id, time_step])
    FROM truck_readouts
)
SELECT table_name, column_name, row_id, count(*) AS violations
FROM cells
WHERE v IS NULL OR NOT isfinite(v)
GROUP BY ALL
