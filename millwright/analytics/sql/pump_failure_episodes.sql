-- The runs of each pump's failing readings.
WITH pumps AS (
    SELECT *, TIMESTAMP '2024-01-01' + to_minutes(row_number() OVER (ORDER BY line_no) - 1) AS t FROM pump_readings
),
runs AS (
    SELECT *, count(*) FILTER (maintenance_flag = 0) OVER of_pump AS run_no,
           lead(line_no) OVER of_pump IS NOT NULL AS is_followed
    FROM pumps
    WHERE pump_id IS NOT NULL AND maintenance_flag IS NOT NULL
    WINDOW of_pump AS (PARTITION BY pump_id ORDER BY line_no)
)
SELECT pump_id, min(line_no) AS first_line_no, min(t) AS started_at, max(t) AS ended_at, count(*) AS reading_count,
       max(vibration) FILTER (isfinite(vibration)) AS max_vibration,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature, bool_and(is_followed) AS recovered
FROM runs
WHERE maintenance_flag <> 0
GROUP BY pump_id, run_no
