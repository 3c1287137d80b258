-- The first row of each cycle number.
SELECT udi, line_no, product_id, product_type, air_temperature_k, process_temperature_k,
       rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure
FROM machine_cycles
WHERE udi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY udi ORDER BY line_no) = 1
