-- The texts that are too wide for their column or not among its allowed values.
WITH cells AS (
    SELECT 'equipment_registry' AS table_name, column_name, equipment_key AS row_id, bad_value
    FROM equipment_registry UNPIVOT (bad_value FOR column_name IN (
        machine_id, vehicle_id, compressor_id, pump_id, equipment_type, manufacturer, source_system))
    UNION ALL
    SELECT 'sensor_history', column_name, measurement_id, bad_value
    FROM sensor_history UNPIVOT (bad_value FOR column_name IN (source_system, failure_type))
)
SELECT table_name, column_name, rule, row_id, bad_value, CAST(length(rtrim(bad_value, ' ')) AS INTEGER) AS text_length
FROM (SELECT *, unnest(['length', 'domain']) AS rule FROM cells)
WHERE if(rule = 'length',
         text_length > CASE WHEN column_name = 'manufacturer' THEN 100
                            WHEN column_name IN ('vehicle_id', 'equipment_type') THEN 50 ELSE 20 END,
         table_name = 'equipment_registry' AND column_name = 'source_system'
             AND bad_value NOT IN ('AI4I', 'SCANIA', 'MetroPT3', 'Pump'))
