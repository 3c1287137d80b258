-- The equipment dimension after registering the units of all feeds.
WITH newcomers AS (
    SELECT 1 AS kind_no, 0 AS first_seen, 'M001' AS machine_id,
           'CNC_Machine' AS equipment_type, 'Siemens' AS manufacturer, 'AI4I' AS source_system
    WHERE NOT EXISTS (FROM equipment_registry e WHERE e.machine_id = 'M001')
    UNION ALL BY NAME
    SELECT 2 AS kind_no, min(line_no) AS first_seen, CAST(f.vehicle_id AS VARCHAR) AS vehicle_id,
           'Truck' AS equipment_type, 'SCANIA' AS manufacturer, 'SCANIA' AS source_system
    FROM truck_readouts f ANTI JOIN equipment_registry e ON e.vehicle_id = CAST(f.vehicle_id AS VARCHAR)
    WHERE f.vehicle_id IS NOT NULL
    GROUP BY f.vehicle_id
    UNION ALL BY NAME
    SELECT 3 AS kind_no, min(reading_no) AS first_seen, compressor_id,
           'AirCompressor' AS equipment_type, 'Knorr-Bremse' AS manufacturer, 'MetroPT3' AS source_system
    FROM compressor_readings ANTI JOIN equipment_registry USING (compressor_id)
    GROUP BY compressor_id
    UNION ALL BY NAME
    SELECT 4 AS kind_no, min(line_no) AS first_seen, CAST(f.pump_id AS VARCHAR) AS pump_id,
           'IndustrialPump' AS equipment_type, 'Grundfos' AS manufacturer, 'Pump' AS source_system
    FROM pump_readings f ANTI JOIN equipment_registry e ON e.pump_id = CAST(f.pump_id AS VARCHAR)
    WHERE f.pump_id IS NOT NULL
    GROUP BY f.pump_id
)
SELECT * EXCLUDE (created_at), false AS is_new FROM equipment_registry
UNION ALL BY NAME
SELECT * EXCLUDE (kind_no, first_seen), true AS is_new,
       (SELECT coalesce(max(equipment_key), 0) FROM equipment_registry)
           + row_number() OVER (ORDER BY kind_no, first_seen) AS equipment_key
FROM newcomers
