-- Neighbouring reading times more than a minute apart.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds, gap_seconds // 10 - 1 AS missed_samples
FROM (SELECT compressor_id, lag(t) OVER (PARTITION BY compressor_id ORDER BY t) AS gap_start, t AS gap_end
      FROM readings)
WHERE gap_seconds > 60
