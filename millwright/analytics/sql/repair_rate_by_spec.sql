-- Repair rates per specification and category.
WITH outcomes AS (
    SELECT vehicle_id, length_of_study_time_step AS study_length, in_study_repair <> 0 AS repaired
    FROM (FROM truck_repairs QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY line_no DESC) = 1)
    WHERE vehicle_id IS NOT NULL AND isfinite(study_length) AND study_length > 0 AND in_study_repair IS NOT NULL
),
specs AS (FROM truck_specs QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY line_no DESC) = 1),
fleet AS (FROM outcomes JOIN specs USING (vehicle_id))
SELECT spec_name, category, count(*) AS vehicle_count, count(*) FILTER (repaired) AS repair_count,
       repair_count / vehicle_count AS repair_rate, 1000 * repair_count / sum(study_length) AS repairs_per_1000_steps,
       repair_rate / (SELECT nullif(avg(CAST(repaired AS INTEGER)), 0) FROM fleet) AS lift
FROM fleet UNPIVOT INCLUDE NULLS (category FOR spec_name IN (COLUMNS('^spec_')))
GROUP BY spec_name, category
