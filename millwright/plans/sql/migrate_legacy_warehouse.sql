-- What becomes of each earlier fact: the first rule that it breaks, or its merged equipment key.
WITH merged AS (
    SELECT equipment_key,
           if(coalesce(machine_id, vehicle_id, compressor_id, pump_id) IS NULL, equipment_key,
              min(equipment_key) OVER (PARTITION BY machine_id, vehicle_id, compressor_id, pump_id)) AS merged_key
    FROM equipment_registry
    WHERE source_system IN ('AI4I', 'SCANIA', 'MetroPT3', 'Pump')
      AND coalesce(length(rtrim(COLUMNS(['machine_id', 'compressor_id', 'pump_id']), ' ')), 0) <= 20
      AND coalesce(length(rtrim(vehicle_id, ' ')), 0) <= 50 AND coalesce(length(rtrim(equipment_type, ' ')), 0) <= 50
      AND coalesce(length(rtrim(manufacturer, ' ')), 0) <= 100
),
hours AS (
    SELECT CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key
    FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) calendar(t)
),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY measurement_id) AS version_count
    FROM (SELECT *, count(*) AS copies FROM sensor_history GROUP BY ALL)
)
SELECT measurement_id, equipment_key, time_key,
       CASE WHEN copy_no > 0 THEN 'replay'
            WHEN version_count > 1 THEN 'clash'
            WHEN equipment_key IS NULL OR time_key IS NULL OR source_system IS NULL OR label_binary IS NULL
                THEN 'missing_value'
            WHEN length(rtrim(source_system, ' ')) > 20 OR length(rtrim(failure_type, ' ')) > 20 THEN 'too_long'
            WHEN merged_key IS NULL THEN 'unknown_equipment'
            WHEN hours.time_key IS NULL THEN 'unknown_hour'
            ELSE 'migrated' END AS outcome,
       if(outcome = 'migrated', merged_key, NULL) AS new_equipment_key
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM versions)
LEFT JOIN merged USING (equipment_key)
LEFT JOIN hours USING (time_key)
