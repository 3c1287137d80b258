-- Each failure type with its rows, its units and its three worst-hit units.
WITH failure_types(failure_type_key, failure_code, failure_name, failure_category, severity_level) AS (
    VALUES (1, 'TWF', 'Tool Wear Failure', 'Mechanical', 2),
           (2, 'HDF', 'Heat Dissipation Failure', 'Thermal', 1),
           (3, 'PWF', 'Power Failure', 'Electrical', 1),
           (4, 'OSF', 'Overstrain Failure', 'Mechanical', 2),
           (5, 'RNF', 'Random Failure', 'Unknown', 3),
           (6, 'Air_Leak', 'Air Compressor Leak', 'Leak', 2),
           (7, 'Pump_Failure', 'Pump Malfunction', 'Mechanical', 1)
),
worst_hit AS (
    SELECT failure_type AS failure_code, list(equipment_key ORDER BY n DESC, equipment_key)[:3] AS units
    FROM (SELECT failure_type, equipment_key, count(*) AS n FROM sensor_history GROUP BY ALL)
    WHERE equipment_key IS NOT NULL
    GROUP BY failure_type
)
SELECT failure_types.*, count(measurement_id) AS row_count, count(*) FILTER (label_binary = 1) AS labelled_rows,
       count(DISTINCT equipment_key) AS equipment_count, coalesce(any_value(units), []) AS top_equipment
FROM failure_types
LEFT JOIN worst_hit USING (failure_code)
LEFT JOIN sensor_history ON failure_type = failure_code
GROUP BY ALL
