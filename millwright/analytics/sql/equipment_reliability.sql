-- Outages, mean times and availability per unit.
WITH hourly AS (
    SELECT *, try_strptime(CAST(time_key AS VARCHAR), '%Y%m%d%H') AS t
    FROM sensor_history
    WHERE time_key BETWEEN 2020000000 AND 2026999999 AND strftime(t, '%Y%m%d%H') = CAST(time_key AS VARCHAR)
),
observed AS (
    SELECT equipment_key, t, max(label_binary) = 1 AS failing
    FROM hourly
    WHERE equipment_key IS NOT NULL AND label_binary IN (0, 1)
    GROUP BY ALL
)
SELECT o.equipment_key, count(*) AS observed_hours, count(*) FILTER (o.failing) AS failing_hours,
       count(*) FILTER (o.failing AND previous.failing IS NOT TRUE) AS outages,
       (observed_hours - failing_hours) / nullif(outages, 0) AS mtbf_hours,
       failing_hours / nullif(outages, 0) AS mttr_hours,
       (observed_hours - failing_hours) / observed_hours AS availability
FROM observed o
LEFT JOIN observed previous ON previous.equipment_key = o.equipment_key AND previous.t = o.t - INTERVAL 1 HOUR
GROUP BY o.equipment_key
