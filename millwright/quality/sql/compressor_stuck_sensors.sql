-- Runs of 18 or more equal values of an analog sensor.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
),
changes AS (
    SELECT compressor_id, sensor, t, reading_no, v,
           v IS DISTINCT FROM lag(v) OVER (PARTITION BY compressor_id, sensor ORDER BY t, reading_no) AS changed
    FROM readings UNPIVOT (v FOR sensor IN (tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current))
    WHERE isfinite(v)
),
runs AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY compressor_id, sensor ORDER BY t, reading_no) AS run_no
    FROM changes
)
SELECT compressor_id, sensor, any_value(reading_no) FILTER (changed) AS first_reading_no,
       min(t) AS started_at, max(t) AS ended_at, count(*) AS reading_count, min(v) AS stuck_value
FROM runs
GROUP BY compressor_id, sensor, run_no
HAVING count(*) >= 18
