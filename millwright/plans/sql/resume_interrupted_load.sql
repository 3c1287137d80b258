-- What one uninterrupted load stores per compressor and hour.
WITH timed AS (
    SELECT *, CASE WHEN strftime(try_strptime(read_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = read_at
                    AND length(read_at) = 19 THEN CAST(read_at AS TIMESTAMP) END AS t
    FROM compressor_readings
)
SELECT compressor_id, CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key, count(*) AS row_count,
       count(DISTINCT reading_no) AS distinct_readings,
       min(reading_no) AS first_reading_no, max(reading_no) AS last_reading_no
FROM timed
WHERE year(t) BETWEEN 2020 AND 2026
GROUP BY ALL
