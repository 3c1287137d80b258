-- The machine facts: valid cycles, stamped an hour apart by their place among all cycles.
WITH cycles AS (
    SELECT *, TIMESTAMP '2024-01-01' + to_hours(row_number() OVER (ORDER BY line_no) - 1) AS t FROM machine_cycles
)
SELECT row_number() OVER (ORDER BY line_no) AS measurement_id,
       (SELECT coalesce(min(equipment_key) FILTER (machine_id = 'M001'), max(equipment_key) + 1, 1)
        FROM equipment_registry) AS equipment_key,
       CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key, udi, air_temperature_k, process_temperature_k,
       CAST(rotational_speed_rpm AS DOUBLE) AS rotational_speed_rpm, torque_nm,
       CAST(tool_wear_min AS DOUBLE) AS tool_wear_min, rtrim(product_type, ' ') AS product_type,
       twf <> 0 AS twf_failure, hdf <> 0 AS hdf_failure, pwf <> 0 AS pwf_failure, osf <> 0 AS osf_failure,
       rnf <> 0 AS rnf_failure, machine_failure <> 0 AS machine_failure
FROM cycles
WHERE udi IS NOT NULL AND isfinite(air_temperature_k) AND isfinite(process_temperature_k)
      AND rotational_speed_rpm IS NOT NULL AND isfinite(torque_nm) AND tool_wear_min IS NOT NULL
      AND coalesce(length(rtrim(product_type, ' ')), 0) <= 1
