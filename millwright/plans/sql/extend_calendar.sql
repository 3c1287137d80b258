-- The calendar after its four ranges, each hour with the range that brought it.
SELECT CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key, t AS full_timestamp, CAST(t AS DATE) AS calendar_date,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour,
       CASE WHEN hour(t) < 6 OR hour(t) > 21 THEN 'Night' WHEN hour(t) < 14 THEN 'Morning'
            ELSE 'Afternoon' END AS shift,
       CASE WHEN year(t) = 2024 THEN 1 WHEN year(t) < 2024 THEN 2 WHEN year(t) <= 2026 THEN 3 ELSE 4 END AS range_no
FROM (
    SELECT unnest(range(TIMESTAMP '2020-01-01',
                        greatest(TIMESTAMP '2027-01-01', TIMESTAMP '2024-01-01' + to_hours(count(*))),
                        INTERVAL 1 HOUR)) AS t
    FROM machine_cycles
)
