-- The units of all four feeds in the order of their keys, each with its number of facts.
WITH timed AS (
    SELECT *, CASE WHEN strftime(try_strptime(read_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = read_at
                    AND length(read_at) = 19 THEN CAST(read_at AS TIMESTAMP) END AS t
    FROM compressor_readings
),
truck_outcomes AS (
    SELECT vehicle_id, 'train' AS data_split, line_no AS match_no, in_study_repair AS flag FROM truck_repairs
    UNION ALL
    SELECT vehicle_id, data_split, line_no, class_label FROM truck_labels WHERE data_split <> 'train'
),
units AS (
    SELECT 1 AS source_no, 'AI4I' AS source_system, 'M001' AS natural_id, 0 AS first_seen, count(*) AS fact_rows
    FROM machine_cycles
    WHERE udi IS NOT NULL AND isfinite(air_temperature_k) AND isfinite(process_temperature_k)
      AND rotational_speed_rpm IS NOT NULL AND isfinite(torque_nm) AND tool_wear_min IS NOT NULL
      AND coalesce(length(rtrim(product_type, ' ')), 0) <= 1
    UNION ALL
    SELECT 2, 'SCANIA', CAST(vehicle_id AS VARCHAR), min(line_no),
           count(*) FILTER (isfinite(time_step) AND round(time_step) BETWEEN -2147483648 AND 2147483647)
    FROM truck_readouts LEFT JOIN truck_outcomes USING (vehicle_id, data_split)
    GROUP BY vehicle_id
    UNION ALL
    SELECT 3, 'MetroPT3', compressor_id, min(reading_no), count(*) FILTER (year(t) BETWEEN 2020 AND 2026)
    FROM timed GROUP BY compressor_id
    UNION ALL
    SELECT 4, 'Pump', CAST(pump_id AS VARCHAR), min(line_no), count(maintenance_flag)
    FROM pump_readings GROUP BY pump_id
)
SELECT row_number() OVER (ORDER BY source_no, first_seen) AS equipment_key, source_system, natural_id, fact_rows
FROM units
WHERE natural_id IS NOT NULL
