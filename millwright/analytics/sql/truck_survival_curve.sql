-- The Kaplan-Meier curve of the trucks' study lengths.
WITH outcomes AS (
    SELECT vehicle_id, length_of_study_time_step AS study_length, in_study_repair <> 0 AS repaired
    FROM (FROM truck_repairs QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY line_no DESC) = 1)
    WHERE vehicle_id IS NOT NULL AND isfinite(study_length) AND study_length > 0 AND in_study_repair IS NOT NULL
),
exits AS (
    SELECT study_length AS time_step, CAST(sum(count(*)) OVER (ORDER BY study_length DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (repaired) AS repairs, count(*) FILTER (NOT repaired) AS censored
    FROM outcomes
    GROUP BY study_length
)
SELECT *, product(1 - repairs / at_risk) OVER so_far AS survival,
       sum(repairs / at_risk) OVER so_far AS cumulative_hazard
FROM exits
WINDOW so_far AS (ORDER BY time_step)
