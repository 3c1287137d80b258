-- The values more than 3.5 robust standard deviations from their pump's median.
WITH cells AS (
    SELECT line_no, sensor, pump_id, sensor_value,
           median(sensor_value) OVER (PARTITION BY pump_id, sensor) AS median_value
    FROM pump_readings UNPIVOT (sensor_value FOR sensor IN (temperature, vibration, pressure, flow_rate, rpm))
    WHERE pump_id IS NOT NULL AND isfinite(sensor_value)
)
SELECT *, 0.6745 * (sensor_value - median_value) / mad AS robust_score
FROM (SELECT *, median(abs(sensor_value - median_value)) OVER (PARTITION BY pump_id, sensor) AS mad FROM cells)
WHERE mad > 0 AND abs(robust_score) > 3.5
