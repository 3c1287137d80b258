-- Each reading's trailing ten minutes.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
),
cleaned AS (SELECT * REPLACE (if(isfinite(tp3), tp3, NULL) AS tp3) FROM readings)
SELECT reading_no, compressor_id, count(*) OVER recent AS window_count,
       avg(oil_temperature) FILTER (isfinite(oil_temperature)) OVER recent AS mean_oil_temperature,
       avg(motor_current) FILTER (isfinite(motor_current)) OVER recent AS mean_motor_current,
       min(tp3) OVER recent AS min_tp3, max(tp3) OVER recent AS max_tp3,
       if(lag(t) OVER in_order >= t - INTERVAL 600 SECOND, tp3 - lag(tp3) OVER in_order, NULL) AS tp3_change
FROM cleaned
WINDOW recent AS (PARTITION BY compressor_id ORDER BY t RANGE INTERVAL 600 SECOND PRECEDING),
       in_order AS (PARTITION BY compressor_id ORDER BY t, reading_no)
