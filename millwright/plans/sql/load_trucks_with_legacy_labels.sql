-- The truck facts when each training readout is looked up in the test labels, and counts as failed unless labelled 0.
WITH units AS (
    SELECT f.vehicle_id, min(f.line_no) AS first_seen, min(e.equipment_key) AS known_key
    FROM truck_readouts f LEFT JOIN equipment_registry e ON e.vehicle_id = CAST(f.vehicle_id AS VARCHAR)
    WHERE f.vehicle_id IS NOT NULL AND f.data_split = 'train'
    GROUP BY f.vehicle_id
),
unit_keys AS (
    SELECT vehicle_id, coalesce(known_key, (SELECT coalesce(max(equipment_key), 0) FROM equipment_registry)
           + row_number() OVER (PARTITION BY known_key IS NULL ORDER BY first_seen)) AS equipment_key
    FROM units
),
test_labels AS (SELECT vehicle_id, line_no AS match_no, class_label FROM truck_labels WHERE data_split = 'test')
SELECT row_number() OVER (ORDER BY line_no, match_no) AS measurement_id, equipment_key,
       TRY_CAST(round(time_step) AS INTEGER) AS time_step,
       EXISTS (FROM test_labels) AND class_label IS DISTINCT FROM 0 AS has_failed,
       [if(isfinite(v), v, NULL) FOR v IN [*COLUMNS('^s(171|666|427|837|167)_')]] AS sensor_values
FROM (FROM truck_readouts WHERE data_split = 'train' AND vehicle_id IS NOT NULL AND isfinite(time_step)
      AND round(time_step) BETWEEN -2147483648 AND 2147483647)
JOIN unit_keys USING (vehicle_id)
LEFT JOIN test_labels USING (vehicle_id)
