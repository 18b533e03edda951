-- Active Patients whose id is a trimmed line of a .txt roster.
SELECT DISTINCT json_extract_string(body, '$.id') AS patient_id
FROM server_records
WHERE resource_type = 'Patient'
  AND coalesce(json_extract_string(body, '$.active'), 'true') <> 'false'
  AND json_extract_string(body, '$.id') IN (
    SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') FROM roster_lines
    WHERE lower(roster_file) LIKE '%.txt')
