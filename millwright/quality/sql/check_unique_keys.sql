-- The measurement ids that occur more than once.
SELECT measurement_id, count(*) AS row_count, count(DISTINCT h) AS version_count,
       if(version_count = 1, 'replay', 'clash') AS kind
FROM sensor_history h
GROUP BY measurement_id
HAVING count(*) > 1
