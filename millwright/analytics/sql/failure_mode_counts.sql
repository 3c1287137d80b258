-- The cycles of each recorded mode, by their overall failure flag.
WITH active AS (
    SELECT line_no, machine_failure,
           list_filter(['TWF', 'HDF', 'PWF', 'OSF', 'RNF'], lambda code, n: [twf, hdf, pwf, osf, rnf][n] <> 0) AS modes
    FROM machine_cycles
),
covered AS (SELECT *, unnest(list_append(modes, if(len(modes) > 0, 'ANY', 'NONE'))) AS failure_code FROM active)
SELECT failure_code, count(line_no) AS occurrences, count(*) FILTER (len(modes) = 1) AS sole_mode,
       count(*) FILTER (machine_failure <> 0) AS target_set, count(*) FILTER (machine_failure = 0) AS target_clear,
       count(line_no) - count(machine_failure) AS target_missing
FROM (SELECT unnest(['TWF', 'HDF', 'PWF', 'OSF', 'RNF', 'ANY', 'NONE']) AS failure_code)
LEFT JOIN covered USING (failure_code)
GROUP BY failure_code
