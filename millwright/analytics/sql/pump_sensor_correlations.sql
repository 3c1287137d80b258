-- Pearson's coefficient for every two pump variables.
WITH variables AS (
    SELECT unnest(['temperature', 'vibration', 'pressure', 'flow_rate', 'rpm',
                   'operational_hours', 'maintenance_flag']) AS name
),
cells AS (
    FROM (SELECT * REPLACE (CAST(maintenance_flag <> 0 AS DOUBLE) AS maintenance_flag) FROM pump_readings)
    UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (line_no, pump_id))))
    WHERE isfinite(v)
),
paired AS (
    SELECT a.name AS variable_a, b.name AS variable_b, a.v AS x, b.v AS y FROM cells a JOIN cells b USING (line_no)
)
SELECT variable_a, variable_b, count(x) AS pair_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (SELECT a.name AS variable_a, b.name AS variable_b FROM variables a JOIN variables b ON a.name < b.name)
LEFT JOIN paired USING (variable_a, variable_b)
GROUP BY ALL
