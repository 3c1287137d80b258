-- How each CSV file's header differs from the usual one for its name.
WITH lines AS (
    SELECT folder, file_name, line_no,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) - 1 AS record_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines
    WHERE line_text <> ''
),
headers AS (SELECT folder, file_name, line_no, fields AS header FROM lines WHERE record_no = 0),
files AS (SELECT *, lower(file_name) AS name FROM headers WHERE ends_with(file_name, '.csv')),
usual_headers AS (
    SELECT name, header AS usual FROM files GROUP BY name, header
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, min(line_no)) = 1
),
compared AS (
    SELECT *,
           list_filter(usual, lambda c, n: NOT list_contains(header, c) AND list_position(usual, c) = n) AS missing,
           list_filter(header, lambda c, n: NOT list_contains(usual, c) AND list_position(header, c) = n) AS extra
    FROM files JOIN usual_headers USING (name)
)
SELECT folder, file_name,
       CASE WHEN header = usual THEN 'same' WHEN len(missing || extra) > 0 THEN 'changed'
            ELSE 'reordered' END AS verdict,
       missing AS missing_columns, extra AS extra_columns
FROM compared
