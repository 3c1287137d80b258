-- The increase and rate of each counter between a truck's readouts.
WITH readouts AS (
    FROM truck_readouts
    WHERE vehicle_id IS NOT NULL AND isfinite(time_step)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, time_step ORDER BY line_no DESC) = 1
),
steps AS (
    SELECT vehicle_id, sensor, line_no, time_step, v, lag(v) OVER in_order AS previous,
           time_step - lag(time_step) OVER in_order AS elapsed
    FROM readouts UNPIVOT (v FOR sensor IN (s171_0, s666_0, s427_0, s837_0, s309_0, s835_0, s370_0, s100_0))
    WHERE isfinite(v)
    WINDOW in_order AS (PARTITION BY vehicle_id, sensor ORDER BY time_step)
)
SELECT vehicle_id, sensor, line_no, time_step, elapsed, if(v < previous, v, v - previous) AS increase,
       increase / elapsed AS rate, v < previous AS was_reset
FROM steps
WHERE previous IS NOT NULL
