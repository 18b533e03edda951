-- Medications named by export 6's requests and dispenses and not already in export 6, with
-- whether the server holds them or their fetch failed temporarily.
WITH rl AS (
  SELECT json_extract_string(line, '$.resourceType') AS resource_type, json_extract_string(line, '$.id') AS id, line
  FROM export_lines
  WHERE export_seq = 6 AND NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
), t AS (
  SELECT DISTINCT regexp_replace(json_extract_string(line, '$.medicationReference.reference'), '/_history/[^/]*$', '') AS target_ref
  FROM rl WHERE resource_type IN ('MedicationRequest', 'MedicationDispense')
), f AS (
  SELECT reference, bool_or(retryable) AS retryable FROM fetch_failures GROUP BY reference
)
SELECT t.target_ref,
  CASE WHEN t.target_ref IN (SELECT ref FROM server_records) THEN 'newly_done'
       WHEN coalesce(f.retryable, false) THEN 'retry_error' ELSE 'fatal_error' END AS status
FROM t LEFT JOIN f ON f.reference = t.target_ref
WHERE starts_with(t.target_ref, 'Medication/')
  AND t.target_ref NOT IN (SELECT 'Medication/' || id FROM rl WHERE resource_type = 'Medication')
