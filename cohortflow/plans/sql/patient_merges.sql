-- Distinct (patient, replaced patient) pairs of Patient 'replaces' links.
WITH l AS (
  SELECT json_extract_string(body, '$.id') AS patient_id, unnest(json_extract(body, '$.link[*]')) AS link
  FROM server_records WHERE resource_type = 'Patient'
)
SELECT DISTINCT patient_id,
  regexp_replace(substr(json_extract_string(link, '$.other.reference'), 9), '/_history/[^/]*$', '') AS replaced_id
FROM l
WHERE json_extract_string(link, '$.type') = 'replaces'
  AND starts_with(json_extract_string(link, '$.other.reference'), 'Patient/')
