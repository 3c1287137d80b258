-- The truck sensors by how far repaired trucks deviate at their last readout.
WITH outcomes AS (
    SELECT vehicle_id, length_of_study_time_step AS study_length, in_study_repair <> 0 AS repaired
    FROM (FROM truck_repairs QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY line_no DESC) = 1)
    WHERE vehicle_id IS NOT NULL AND isfinite(study_length) AND study_length > 0 AND in_study_repair IS NOT NULL
),
numeric_readouts AS (
    SELECT * REPLACE (if(regexp_full_match(trim(s459_8, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                         TRY_CAST(s459_8 AS DOUBLE), NULL) AS s459_8)
    FROM truck_readouts
),
last_readouts AS (
    FROM numeric_readouts JOIN outcomes USING (vehicle_id)
    WHERE isfinite(time_step)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time_step DESC, line_no DESC) = 1
),
sensors AS (SELECT column_name AS sensor FROM (DESCRIBE truck_readouts) WHERE regexp_matches(column_name, '^s\d')),
sensor_values AS (
    SELECT sensor, v, repaired AS failing FROM last_readouts UNPIVOT (v FOR sensor IN (COLUMNS('^s\d')))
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
