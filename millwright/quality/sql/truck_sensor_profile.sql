-- Null, unreadable and finite values per data split and sensor.
WITH readouts AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(trim(s459_8, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           THEN coalesce(TRY_CAST(s459_8 AS DOUBLE), 'NaN')
                           WHEN s459_8 IS NOT NULL THEN 'NaN' END AS s459_8)
    FROM truck_readouts
)
SELECT data_split, sensor, count(*) - count(v) AS null_count, count(*) FILTER (NOT isfinite(v)) AS bad_count,
       count(*) FILTER (isfinite(v)) AS value_count, min(v) FILTER (isfinite(v)) AS min_value,
       max(v) FILTER (isfinite(v)) AS max_value, avg(v) FILTER (isfinite(v)) AS mean_value
FROM readouts UNPIVOT INCLUDE NULLS (v FOR sensor IN (COLUMNS('^s\d')))
GROUP BY ALL
