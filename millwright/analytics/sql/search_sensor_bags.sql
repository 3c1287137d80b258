-- The matches of the standard searches per truck. No bag has the key 459_8.
SELECT search_name, vehicle_id, count(*) AS hit_count, min(line_no) AS first_line_no
FROM (
    SELECT vehicle_id, line_no, unnest(['has_167_0', if(s167_9 = 0, '167_9_is_zero', NULL),
                                        if(isfinite(s666_0), NULL, '666_0_is_null')]) AS search_name
    FROM truck_readouts
)
WHERE vehicle_id IS NOT NULL AND search_name IS NOT NULL
GROUP BY ALL
