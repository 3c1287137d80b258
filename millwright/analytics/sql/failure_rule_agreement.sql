-- Each physical rule against its recorded flag.
WITH rules AS (
    SELECT *, if(isfinite(torque_nm), torque_nm * rotational_speed_rpm * 2 * pi() / 60, NULL) AS power_w,
           tool_wear_min BETWEEN 200 AND 240 AS twf_rule,
           if(isfinite(process_temperature_k) AND isfinite(air_temperature_k) AND rotational_speed_rpm IS NOT NULL,
              process_temperature_k - air_temperature_k < 8.6 AND rotational_speed_rpm < 1380, NULL) AS hdf_rule,
           power_w < 3500 OR power_w > 9000 AS pwf_rule,
           if(isfinite(torque_nm), tool_wear_min * torque_nm, NULL)
               > CASE product_type WHEN 'L' THEN 11000 WHEN 'M' THEN 12000 WHEN 'H' THEN 13000 END AS osf_rule
    FROM machine_cycles
),
pairs AS (
    SELECT line_no, unnest(['TWF', 'HDF', 'PWF', 'OSF']) AS failure_code,
           unnest([twf_rule, hdf_rule, pwf_rule, osf_rule]) AS holds, unnest([twf, hdf, pwf, osf]) <> 0 AS recorded
    FROM rules
)
SELECT failure_code, count(*) FILTER (holds AND recorded) AS hits,
       count(*) FILTER (holds AND NOT recorded) AS false_alarms, count(*) FILTER (NOT holds AND recorded) AS misses,
       count(*) FILTER (NOT holds AND NOT recorded) AS clear,
       count(line_no) FILTER (holds IS NULL OR recorded IS NULL) AS undecided,
       hits / nullif(hits + false_alarms, 0) AS rule_precision, hits / nullif(hits + misses, 0) AS rule_recall
FROM (SELECT unnest(['TWF', 'HDF', 'PWF', 'OSF']) AS failure_code) LEFT JOIN pairs USING (failure_code)
GROUP BY failure_code
