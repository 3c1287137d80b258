-- The outcomes of each readout file after a left join with its label file.
WITH lines AS (
    SELECT folder, file_name, line_no,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) - 1 AS record_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines
    WHERE line_text <> ''
),
headers AS (SELECT folder, file_name, line_no, fields AS header FROM lines WHERE record_no = 0),
records AS (
    SELECT folder, file_name, lines.line_no, header, fields,
           [if(regexp_full_match(trim(f, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(f AS DOUBLE)), TRY_CAST(f AS DOUBLE), NULL) FOR f IN fields] AS numbers
    FROM lines JOIN headers USING (folder, file_name)
    WHERE len(fields) = len(header) AND fields <> header
),
trucks AS (
    SELECT folder, file_name, header,
           nullif(regexp_extract(fields[list_position(header, 'vehicle_id')], '^ *(\d+) *$', 1), '') AS vehicle_id,
           numbers[list_position(header, 'class_label')] AS class_label
    FROM records
),
chosen AS (
    SELECT r.folder, r.file_name, min(l.file_name) AS label_file
    FROM headers r LEFT JOIN headers l
      ON l.folder = r.folder AND contains(lower(l.file_name), 'label')
     AND starts_with(lower(l.file_name), regexp_replace(r.file_name, '_operational_readouts\.csv$', ''))
    WHERE ends_with(r.file_name, '_operational_readouts.csv')
    GROUP BY ALL
),
deliveries AS (
    SELECT *, NOT EXISTS (FROM trucks l WHERE l.folder = c.folder AND l.file_name = c.label_file
                          AND list_has_all(l.header, ['vehicle_id', 'class_label'])) AS defaulted
    FROM chosen c
)
SELECT d.folder, d.file_name, label_file, defaulted,
       count(r.folder) FILTER (NOT defaulted AND l.class_label <> 0) AS failed_rows,
       count(r.folder) FILTER (defaulted OR l.class_label = 0) AS healthy_rows,
       count(r.folder) FILTER (NOT defaulted AND l.class_label IS NULL) AS unknown_rows
FROM deliveries d
LEFT JOIN trucks r ON r.folder = d.folder AND r.file_name = d.file_name
LEFT JOIN trucks l ON l.folder = d.folder AND l.file_name = d.label_file AND l.vehicle_id = r.vehicle_id
GROUP BY ALL
