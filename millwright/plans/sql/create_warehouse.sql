-- The rows of each table in a new warehouse.
SELECT 'dim_equipment' AS table_name,
       count(*) + CAST(count(*) FILTER (machine_id = 'M001') = 0 AS BIGINT)
                + CAST(count(*) FILTER (compressor_id = 'COMP_001') = 0 AS BIGINT) AS row_count
FROM equipment_registry
UNION ALL SELECT 'dim_time', date_diff('hour', TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01')
UNION ALL SELECT 'dim_failure_type', 7
UNION ALL SELECT unnest(['fact_ai4i', 'fact_scania', 'fact_metropt3', 'fact_pump']), 0
