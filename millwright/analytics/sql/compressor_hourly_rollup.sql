-- The readings of each compressor and hour, summarised.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
)
SELECT compressor_id, CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key,
       CASE WHEN hour(t) < 6 OR hour(t) > 21 THEN 'Night' WHEN hour(t) < 14 THEN 'Morning'
            ELSE 'Afternoon' END AS shift,
       count(*) AS reading_count, min(tp3) FILTER (isfinite(tp3)) AS min_tp3,
       avg(tp3) FILTER (isfinite(tp3)) AS mean_tp3,
       avg(oil_temperature) FILTER (isfinite(oil_temperature)) AS mean_oil_temperature,
       max(oil_temperature) FILTER (isfinite(oil_temperature)) AS max_oil_temperature,
       avg(motor_current) FILTER (isfinite(motor_current)) AS mean_motor_current,
       avg(CAST(dv_electric <> 0 AS INTEGER)) FILTER (isfinite(dv_electric)) AS load_share,
       count(*) FILTER (isfinite(lps) AND lps <> 0) AS low_pressure_readings
FROM readings
GROUP BY ALL
