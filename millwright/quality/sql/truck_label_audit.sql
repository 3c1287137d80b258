-- Each training truck's legacy label against its repair record.
WITH judged AS (
    SELECT vehicle_id, readout_count,
           EXISTS (FROM truck_labels WHERE data_split = 'test')
               AND (SELECT class_label FROM truck_labels l WHERE l.vehicle_id = v.vehicle_id AND data_split = 'test'
                    ORDER BY line_no DESC LIMIT 1) IS DISTINCT FROM 0 AS legacy_failed,
           (SELECT in_study_repair <> 0 FROM truck_repairs r WHERE r.vehicle_id = v.vehicle_id
            ORDER BY line_no DESC LIMIT 1) AS recorded_failed
    FROM (SELECT vehicle_id, count(*) AS readout_count FROM truck_readouts
          WHERE data_split = 'train' AND vehicle_id IS NOT NULL GROUP BY vehicle_id) v
)
SELECT *, CASE WHEN recorded_failed IS NULL THEN 'unknown' WHEN recorded_failed = legacy_failed THEN 'agree'
               WHEN legacy_failed THEN 'false_failure' ELSE 'missed_failure' END AS verdict
FROM judged
