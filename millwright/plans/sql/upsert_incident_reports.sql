-- The version of each incident that was reported last.
SELECT incident_id, * EXCLUDE (incident_id)
FROM compressor_incidents
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC NULLS LAST, line_no DESC) = 1
