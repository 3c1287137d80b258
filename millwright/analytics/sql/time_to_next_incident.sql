-- Each reading's distance from its compressor's next and last incident.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
),
incidents AS (SELECT * FROM compressor_incidents WHERE started_at < ended_at)
SELECT reading_no, compressor_id,
       first(incident_id ORDER BY started_at, incident_id) FILTER (started_at > t) AS next_incident_id,
       date_sub('second', t, min(started_at) FILTER (started_at > t)) AS seconds_to_next,
       date_sub('second', max(ended_at) FILTER (ended_at <= t), t) AS seconds_since_last
FROM readings LEFT JOIN incidents USING (compressor_id)
GROUP BY reading_no, compressor_id, t
