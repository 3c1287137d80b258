-- The periods formed by incidents that overlap or touch.
WITH incidents AS (SELECT * FROM compressor_incidents WHERE started_at < ended_at),
openings AS (
    SELECT DISTINCT compressor_id, started_at AS period_start
    FROM incidents i
    WHERE NOT EXISTS (FROM incidents other WHERE other.compressor_id = i.compressor_id
                      AND other.started_at < i.started_at AND other.ended_at >= i.started_at)
)
SELECT i.compressor_id, period_start, max(ended_at) AS period_end,
       date_sub('second', period_start, period_end) AS duration_seconds, count(DISTINCT incident_id) AS incident_count
FROM incidents i ASOF JOIN openings o ON o.compressor_id = i.compressor_id AND i.started_at >= o.period_start
GROUP BY i.compressor_id, period_start
