-- Distinct 'Medication/<id>' keys named by requests and dispenses that no record holds.
WITH e AS (
  SELECT ref AS source_ref,
    regexp_replace(json_extract_string(body, '$.medicationReference.reference'), '/_history/[^/]*$', '') AS target_ref
  FROM server_records WHERE resource_type IN ('MedicationRequest', 'MedicationDispense')
)
SELECT target_ref, count(DISTINCT source_ref) AS n_sources FROM e
WHERE starts_with(target_ref, 'Medication/')
  AND target_ref NOT IN (SELECT ref FROM server_records WHERE resource_type = 'Medication')
GROUP BY target_ref
