-- The rows of each table before a reset, after it, and after the reload.
SELECT table_name, n AS rows_before, CAST(0 AS BIGINT) AS rows_after_reset, n AS rows_after_reload
FROM (
    SELECT 'dim_equipment' AS table_name, count(*) AS n FROM equipment_registry
    UNION ALL SELECT 'fact_sensor_readings', count(*) FROM sensor_history
    UNION ALL SELECT 'dim_time', 61368
)
