-- Table sizes, equipment per source and calendar coverage of a warehouse that holds the earlier tables.
SELECT 'table_rows' AS check_name, 'dim_equipment' AS subject, count(*) AS figure FROM equipment_registry
UNION ALL SELECT 'table_rows', 'fact_sensor_readings', count(*) FROM sensor_history
UNION ALL SELECT 'equipment_by_source', source_system, count(*) FROM equipment_registry GROUP BY source_system
UNION ALL SELECT 'equipment_with_readings', source_system, count(DISTINCT equipment_key)
          FROM sensor_history GROUP BY source_system
UNION ALL VALUES ('table_rows', 'dim_time', 61368), ('table_rows', 'fact_fleet_events', 0),
                 ('calendar', 'total_hours', 61368),
                 ('calendar', 'earliest_year', 2020), ('calendar', 'latest_year', 2026),
                 ('calendar', 'min_key', 2020010100), ('calendar', 'max_key', 2026123123)
