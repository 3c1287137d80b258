-- Each reading with the label that the incident reports give it.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
)
SELECT reading_no, r.compressor_id, t AS read_time, if(count(incident_id) > 0, 'failure', 'unknown') AS label_status,
       CAST(count(incident_id) > 0 AS INTEGER) AS label_binary,
       if(count(incident_id) > 0, 'Air_Leak', NULL) AS failure_type, min(incident_id) AS incident_id
FROM readings r
LEFT JOIN compressor_incidents i ON i.compressor_id = r.compressor_id AND i.started_at <= r.t AND r.t < i.ended_at
GROUP BY reading_no, r.compressor_id, t
