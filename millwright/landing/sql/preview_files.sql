-- The first three records of each CSV file, field by field.
WITH lines AS (
    SELECT folder, file_name, line_no,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) - 1 AS record_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines
    WHERE line_text <> ''
),
headers AS (SELECT folder, file_name, line_no, fields AS header FROM lines WHERE record_no = 0)
SELECT folder, file_name, CAST(record_no AS INTEGER) AS record_no, CAST(n AS INTEGER) AS column_position,
       if(header[n + 1] = '', 'Unnamed: ' || n, header[n + 1]) AS column_name, fields[n + 1] AS field_text
FROM lines JOIN (SELECT *, unnest(range(len(header))) AS n FROM headers) USING (folder, file_name)
WHERE ends_with(file_name, '.csv') AND record_no BETWEEN 1 AND 3
