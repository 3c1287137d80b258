-- The pump sensors by their deviation during malfunction.
WITH sensors AS (
    SELECT unnest(['temperature', 'vibration', 'pressure', 'flow_rate', 'rpm', 'operational_hours']) AS sensor
),
sensor_values AS (
    SELECT sensor, v, maintenance_flag <> 0 AS failing
    FROM pump_readings UNPIVOT (v FOR sensor IN (temperature, vibration, pressure, flow_rate, rpm, operational_hours))
),
figures AS (
    SELECT sensor,
           count(v) FILTER (NOT failing) AS normal_count, count(v) FILTER (failing) AS failing_count,
           avg(v) FILTER (NOT failing) AS normal_mean, avg(v) FILTER (failing) AS failing_mean,
           stddev_samp(v) FILTER (NOT failing) AS normal_stddev,
           if(count(DISTINCT v) FILTER (NOT failing) > 1,
              abs(failing_mean - normal_mean) / normal_stddev, NULL) AS score
    FROM sensors LEFT JOIN (FROM sensor_values WHERE isfinite(v)) USING (sensor)
    GROUP BY sensor
)
SELECT *, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, sensor) AS INTEGER) AS sensor_rank FROM figures
