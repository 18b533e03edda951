-- Per requested type, patients flagged new after the type's last matching export
-- (unfiltered request, updated mode); every flagged patient when none matches.
WITH d AS (
  SELECT export_seq, context, unnest(json_keys(context, '$.done')) AS resource_type
  FROM export_contexts
), l AS (
  SELECT export_seq, resource_type,
    coalesce(CAST(json_extract(json_extract(context, '$.filters'), '$."' || resource_type || '"') AS VARCHAR[]), []) AS filters,
    json_extract_string(context, '$.sinceMode') AS since_mode
  FROM d
), req AS (
  SELECT unnest(['Condition', 'Observation', 'Encounter', 'MedicationRequest', 'AllergyIntolerance']) AS resource_type
), last AS (
  SELECT r.resource_type, coalesce(max(l.export_seq), -1) AS last_seq
  FROM req r LEFT JOIN l ON l.resource_type = r.resource_type
    AND (l.since_mode IS NULL OR l.since_mode = 'updated') AND len(l.filters) = 0
  GROUP BY r.resource_type
)
SELECT DISTINCT last.resource_type, p.patient_id
FROM last JOIN export_new_patients p ON p.export_seq > last.last_seq
