-- The unbroken runs of each compressor's readings under load.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
),
marked AS (
    SELECT *, (lag(dv_electric) OVER in_order <> 0 AND lag(t) OVER in_order >= t - INTERVAL 60 SECOND) AS goes_on
    FROM readings
    WHERE isfinite(dv_electric)
    WINDOW in_order AS (PARTITION BY compressor_id ORDER BY t, reading_no)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY compressor_id ORDER BY t, reading_no) AS cycle_no
    FROM marked
    WHERE dv_electric <> 0
)
SELECT compressor_id, first(reading_no ORDER BY t, reading_no) AS first_reading_no,
       min(t) AS started_at, max(t) AS ended_at, count(*) AS reading_count,
       last(if(isfinite(tp3), tp3, NULL) ORDER BY t, reading_no)
           - first(if(isfinite(tp3), tp3, NULL) ORDER BY t, reading_no) AS pressure_gain,
       date_diff('second', lag(max(t)) OVER (PARTITION BY compressor_id ORDER BY cycle_no), min(t)) AS rest_seconds
FROM numbered
GROUP BY compressor_id, cycle_no
