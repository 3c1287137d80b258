-- The latest reading under a minute old at every tenth second.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
)
SELECT compressor_id, t + to_seconds(age) AS grid_time, reading_no, CAST(age AS INTEGER) AS age_seconds,
       if(isfinite(tp2), tp2, NULL) AS tp2, if(isfinite(tp3), tp3, NULL) AS tp3,
       if(isfinite(oil_temperature), oil_temperature, NULL) AS oil_temperature,
       if(isfinite(motor_current), motor_current, NULL) AS motor_current
FROM (SELECT *, unnest(range((60 - second(t)) % 10, 60, 10)) AS age FROM readings)
QUALIFY row_number() OVER (PARTITION BY compressor_id, grid_time ORDER BY age, reading_no DESC) = 1
