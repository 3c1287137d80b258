-- The first ten hours of the calendar, each with the figures of all of it.
WITH hours AS (
    SELECT unnest(range(TIMESTAMP '2020-01-01',
                        greatest(TIMESTAMP '2027-01-01', TIMESTAMP '2024-01-01' + to_hours(count(*))),
                        INTERVAL 1 HOUR)) AS t
    FROM machine_cycles
)
SELECT time_key, t AS full_timestamp,
       CASE WHEN hour(t) < 6 OR hour(t) > 21 THEN 'Night' WHEN hour(t) < 14 THEN 'Morning'
            ELSE 'Afternoon' END AS shift,
       count(*) OVER () AS total_rows, min(time_key) OVER () AS min_key, max(time_key) OVER () AS max_key,
       min(t) OVER () AS earliest, max(t) OVER () AS latest
FROM (SELECT t, CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key FROM hours)
ORDER BY time_key
LIMIT 10
