-- Temporarily failed keys still needed: unheld Medications named by requests and dispenses,
-- and urls of wanted note attachments without data.
WITH med AS (
  SELECT regexp_replace(json_extract_string(body, '$.medicationReference.reference'), '/_history/[^/]*$', '') AS key,
         'reference' AS kind, ref AS source_ref
  FROM server_records WHERE resource_type IN ('MedicationRequest', 'MedicationDispense')
), a AS (
  SELECT ref AS source_ref, unnest(json_extract(body, '$.presentedForm[*]')) AS att
  FROM server_records WHERE resource_type = 'DiagnosticReport'
  UNION ALL
  SELECT ref, unnest(json_extract(body, '$.content[*].attachment'))
  FROM server_records WHERE resource_type = 'DocumentReference'
), need AS (
  SELECT key, kind, source_ref FROM med
  WHERE starts_with(key, 'Medication/') AND key NOT IN (SELECT ref FROM server_records)
  UNION ALL
  SELECT json_extract_string(att, '$.url'), 'attachment', source_ref FROM a
  WHERE json_extract_string(att, '$.contentType') IS NOT NULL
    AND lower(trim(split_part(json_extract_string(att, '$.contentType'), ';', 1))) IN ('text/plain', 'text/html', 'application/xhtml+xml')
    AND NOT list_contains(json_keys(att), 'data')
    AND json_extract_string(att, '$.url') IS NOT NULL
)
SELECT key, kind, count(DISTINCT source_ref) AS n_sources FROM need
WHERE key IN (SELECT reference FROM fetch_failures WHERE retryable)
GROUP BY key, kind
