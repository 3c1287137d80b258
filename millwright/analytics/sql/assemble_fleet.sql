-- Each readout with its sensors in arrays and the rows sent last about its truck.
WITH numeric_readouts AS (
    SELECT * REPLACE (if(regexp_full_match(trim(s459_8, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                         TRY_CAST(s459_8 AS DOUBLE), NULL) AS s459_8)
    FROM truck_readouts
),
listed_specs AS (
    SELECT vehicle_id, data_split, [*COLUMNS('^spec_')] AS specs FROM truck_specs
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, data_split ORDER BY line_no DESC) = 1
),
last_labels AS (
    SELECT vehicle_id, data_split, class_label FROM truck_labels
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, data_split ORDER BY line_no DESC) = 1
),
last_repairs AS (
    SELECT vehicle_id, length_of_study_time_step AS study_length, in_study_repair FROM truck_repairs
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY line_no DESC) = 1
)
SELECT line_no, data_split, vehicle_id, if(isfinite(time_step), time_step, NULL) AS time_step,
       [if(isfinite(v), v, NULL) FOR v IN [s171_0, s666_0, s427_0, s837_0, s309_0, s835_0, s370_0, s100_0]] AS counters,
       [if(isfinite(v), v, NULL) FOR v IN [*COLUMNS('^s167_')]] AS hist_167,
       [if(isfinite(v), v, NULL) FOR v IN [*COLUMNS('^s272_')]] AS hist_272,
       [if(isfinite(v), v, NULL) FOR v IN [*COLUMNS('^s291_')]] AS hist_291,
       [if(isfinite(v), v, NULL) FOR v IN [*COLUMNS('^s158_')]] AS hist_158,
       [if(isfinite(v), v, NULL) FOR v IN [*COLUMNS('^s459_')]] AS hist_459,
       [if(isfinite(v), v, NULL) FOR v IN [*COLUMNS('^s397_')]] AS hist_397,
       specs, class_label, if(isfinite(study_length), study_length, NULL) AS length_of_study_time_step, in_study_repair
FROM numeric_readouts
LEFT JOIN listed_specs USING (vehicle_id, data_split)
LEFT JOIN last_labels USING (vehicle_id, data_split)
LEFT JOIN last_repairs USING (vehicle_id)
