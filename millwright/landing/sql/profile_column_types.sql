-- The inferred type of each CSV column.
WITH lines AS (
    SELECT folder, file_name, line_no,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) - 1 AS record_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines
    WHERE line_text <> ''
),
headers AS (SELECT folder, file_name, line_no, fields AS header FROM lines WHERE record_no = 0),
cells AS (
    SELECT h.folder, h.file_name, n, header[n + 1] AS name, trim(fields[n + 1], ' ') AS cell,
           cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') AS is_missing
    FROM (SELECT *, unnest(range(len(header))) AS n FROM headers WHERE ends_with(file_name, '.csv')) h
    LEFT JOIN lines l
      ON l.folder = h.folder AND l.file_name = h.file_name AND record_no > 0 AND len(fields) = len(header)
),
typed AS (
    SELECT folder, file_name, CAST(n AS INTEGER) AS column_position,
           if(name = '', 'Unnamed: ' || n, name) AS column_name,
           count(*) FILTER (is_missing) AS missing_count,
           count(*) FILTER (NOT is_missing
                            AND NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS text_count,
           CASE WHEN text_count > 0 OR count(cell) = 0 THEN 'str'
                WHEN bool_and(regexp_full_match(cell, '[+-]?\d{1,18}')) THEN 'int64' ELSE 'float64' END AS dtype
    FROM cells
    GROUP BY folder, file_name, n, name
)
SELECT folder, file_name, column_position, column_name, dtype, missing_count, text_count,
       CAST(count(*) OVER (PARTITION BY folder, file_name, dtype) AS INTEGER) AS columns_of_type
FROM typed
