-- The four physical rules for each cycle.
WITH rules AS (
    SELECT *, if(isfinite(torque_nm), torque_nm * rotational_speed_rpm * 2 * pi() / 60, NULL) AS power_w,
           tool_wear_min BETWEEN 200 AND 240 AS twf_rule,
           if(isfinite(process_temperature_k) AND isfinite(air_temperature_k) AND rotational_speed_rpm IS NOT NULL,
              process_temperature_k - air_temperature_k < 8.6 AND rotational_speed_rpm < 1380, NULL) AS hdf_rule,
           power_w < 3500 OR power_w > 9000 AS pwf_rule,
           if(isfinite(torque_nm), tool_wear_min * torque_nm, NULL)
               > CASE product_type WHEN 'L' THEN 11000 WHEN 'M' THEN 12000 WHEN 'H' THEN 13000 END AS osf_rule
    FROM machine_cycles
)
SELECT line_no, power_w, twf_rule, hdf_rule, pwf_rule, osf_rule FROM rules
