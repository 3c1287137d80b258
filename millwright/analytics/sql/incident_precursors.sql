-- Each analog sensor's deviation from normal before and during incidents.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
),
incidents AS (SELECT * FROM compressor_incidents WHERE started_at < ended_at),
phased AS (
    SELECT *, CASE WHEN EXISTS (FROM incidents i
                                WHERE i.compressor_id = r.compressor_id AND i.started_at <= r.t AND r.t < i.ended_at)
                   THEN 'during'
                   WHEN EXISTS (FROM incidents i WHERE i.compressor_id = r.compressor_id
                                AND i.started_at > r.t AND i.started_at <= r.t + INTERVAL 600 SECOND)
                   THEN 'before' ELSE 'normal' END AS own_phase
    FROM readings r
),
cells AS (
    FROM phased UNPIVOT (v FOR sensor IN (tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current))
    WHERE isfinite(v)
),
wanted AS (
    SELECT sensor, unnest(['before', 'during']) AS phase
    FROM unnest(['tp2', 'tp3', 'h1', 'dv_pressure', 'reservoirs', 'oil_temperature', 'motor_current']) sensors(sensor)
)
SELECT sensor, phase, count(v) FILTER (own_phase = phase) AS value_count,
       avg(v) FILTER (own_phase = phase) AS phase_mean, avg(v) FILTER (own_phase = 'normal') AS normal_mean,
       stddev_samp(v) FILTER (own_phase = 'normal') AS normal_stddev,
       if(count(DISTINCT v) FILTER (own_phase = 'normal') > 1,
          abs(phase_mean - normal_mean) / normal_stddev, NULL) AS score
FROM wanted LEFT JOIN cells USING (sensor)
GROUP BY sensor, phase
