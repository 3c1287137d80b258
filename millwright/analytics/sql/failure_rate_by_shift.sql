-- Failure rates by equipment type, year and shift, with subtotals.
WITH hourly AS (
    SELECT *, try_strptime(CAST(time_key AS VARCHAR), '%Y%m%d%H') AS t
    FROM sensor_history
    WHERE time_key BETWEEN 2020000000 AND 2026999999 AND strftime(t, '%Y%m%d%H') = CAST(time_key AS VARCHAR)
),
described AS (
    SELECT equipment_type, CAST(year(t) AS INTEGER) AS year, equipment_key, label_binary,
           CASE WHEN hour(t) < 6 OR hour(t) > 21 THEN 'Night' WHEN hour(t) < 14 THEN 'Morning'
                ELSE 'Afternoon' END AS shift
    FROM hourly JOIN equipment_registry USING (equipment_key)
    WHERE label_binary IN (0, 1) AND equipment_type IS NOT NULL
)
SELECT equipment_type, year, shift, count(*) AS row_count, count(*) FILTER (label_binary = 1) AS failure_count,
       count(DISTINCT equipment_key) AS equipment_count, failure_count / row_count AS failure_rate
FROM described
GROUP BY ROLLUP (equipment_type, year, shift)
HAVING count(*) > 0
