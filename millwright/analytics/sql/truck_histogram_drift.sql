-- The distance between each truck's first and last complete histogram of each family.
WITH numeric_readouts AS (
    SELECT * REPLACE (if(regexp_full_match(trim(s459_8, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                         TRY_CAST(s459_8 AS DOUBLE), NULL) AS s459_8)
    FROM truck_readouts
),
readouts AS (
    FROM numeric_readouts
    WHERE vehicle_id IS NOT NULL AND isfinite(time_step)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, time_step ORDER BY line_no DESC) = 1
),
histograms AS (
    SELECT vehicle_id, time_step, CAST(sensor[2:4] AS INTEGER) AS family,
           list(v ORDER BY sensor) AS bins, sum(v) AS total
    FROM readouts UNPIVOT INCLUDE NULLS (v FOR sensor IN (COLUMNS('^s(167|272|291|158|459|397)_')))
    GROUP BY ALL
    HAVING bool_and(coalesce(isfinite(v) AND v >= 0, false)) AND total > 0
),
ends AS (
    SELECT vehicle_id, family, count(*) AS readout_count, min(time_step) AS first_step, max(time_step) AS last_step,
           list_zip(arg_min([v / total FOR v IN bins], time_step),
                    arg_max([v / total FOR v IN bins], time_step)) AS pairs
    FROM histograms
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT * EXCLUDE (pairs, distance), if(distance < 1e-9, 0, distance) AS drift
FROM (SELECT *, list_sum([abs(pair[1] - pair[2]) FOR pair IN pairs]) / 2 AS distance FROM ends)
