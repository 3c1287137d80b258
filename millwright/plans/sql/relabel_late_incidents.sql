-- Readings per compressor and day, with those covered by prompt reports and by any report.
WITH readings AS (
    SELECT DISTINCT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t
    FROM compressor_readings
    WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
),
labelled AS (
    SELECT r.compressor_id, r.reading_no, r.t, count(i.line_no) > 0 AS by_any,
           bool_or(i.reported_at <= i.ended_at + INTERVAL 1 HOUR) AS by_prompt
    FROM readings r LEFT JOIN compressor_incidents i
      ON i.compressor_id = r.compressor_id AND i.started_at <= r.t AND r.t < i.ended_at
    GROUP BY ALL
)
SELECT compressor_id, CAST(t AS DATE) AS reading_date, count(*) AS reading_count,
       count(*) FILTER (by_prompt) AS failures_before, count(*) FILTER (by_any) AS failures_after
FROM labelled
GROUP BY ALL
