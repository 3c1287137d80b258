-- The compressor facts: every row with a real time in the calendar.
WITH timed AS (
    SELECT *, CASE WHEN strftime(try_strptime(read_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = read_at
                    AND length(read_at) = 19 THEN CAST(read_at AS TIMESTAMP) END AS t
    FROM compressor_readings
),
units AS (
    SELECT f.compressor_id, min(f.reading_no) AS first_seen, min(e.equipment_key) AS known_key
    FROM compressor_readings f LEFT JOIN equipment_registry e ON e.compressor_id = CAST(f.compressor_id AS VARCHAR)
    WHERE f.compressor_id IS NOT NULL
    GROUP BY f.compressor_id
),
unit_keys AS (
    SELECT compressor_id, coalesce(known_key, (SELECT coalesce(max(equipment_key), 0) FROM equipment_registry)
           + row_number() OVER (PARTITION BY known_key IS NULL ORDER BY first_seen)) AS equipment_key
    FROM units
)
SELECT row_number() OVER (ORDER BY reading_no) AS measurement_id, equipment_key,
       CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key,
       if(isfinite(tp2), tp2, NULL) AS tp2_pressure_bar,
       if(isfinite(tp3), tp3, NULL) AS tp3_pressure_bar,
       if(isfinite(h1), h1, NULL) AS h1_pressure_bar,
       if(isfinite(dv_pressure), dv_pressure, NULL) AS dv_pressure_bar,
       if(isfinite(reservoirs), reservoirs, NULL) AS reservoirs_pressure_bar,
       if(isfinite(oil_temperature), oil_temperature, NULL) AS oil_temperature_celsius,
       if(isfinite(motor_current), motor_current, NULL) AS motor_current_amps,
       if(isfinite(comp), comp, NULL) <> 0 AS comp_signal,
       if(isfinite(dv_electric), dv_electric, NULL) <> 0 AS dv_electric_signal,
       if(isfinite(towers), towers, NULL) <> 0 AS towers_signal,
       if(isfinite(mpg), mpg, NULL) <> 0 AS mpg_signal,
       if(isfinite(lps), lps, NULL) <> 0 AS lps_signal,
       if(isfinite(pressure_switch), pressure_switch, NULL) <> 0 AS pressure_switch,
       if(isfinite(oil_level), oil_level, NULL) <> 0 AS oil_level_ok,
       if(isfinite(caudal_impulses), caudal_impulses, NULL) <> 0 AS caudal_impulse,
       'unknown' AS label_status
FROM timed JOIN unit_keys USING (compressor_id)
WHERE year(t) BETWEEN 2020 AND 2026
