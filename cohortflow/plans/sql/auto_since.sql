-- Greatest done time of matching exports per requested type (Condition, Observation,
-- Immunization, Device; unfiltered; updated mode), and '*' = the earliest, null if any is null.
WITH d AS (
  SELECT export_seq, context, unnest(json_keys(context, '$.done')) AS resource_type
  FROM export_contexts
), l AS (
  SELECT resource_type,
    json_extract_string(json_extract(context, '$.done'), '$."' || resource_type || '"') AS done_text,
    coalesce(CAST(json_extract(json_extract(context, '$.filters'), '$."' || resource_type || '"') AS VARCHAR[]), []) AS filters,
    json_extract_string(context, '$.sinceMode') AS since_mode
  FROM d
), req AS (
  SELECT unnest(['Condition', 'Observation', 'Immunization', 'Device']) AS resource_type
), per_type AS (
  SELECT r.resource_type,
    arg_max(l.done_text, CAST(l.done_text AS TIMESTAMPTZ)) AS cutoff,
    max(CAST(l.done_text AS TIMESTAMPTZ)) AS cutoff_at
  FROM req r LEFT JOIN l ON l.resource_type = r.resource_type
    AND (l.since_mode IS NULL OR l.since_mode = 'updated') AND len(l.filters) = 0
  GROUP BY r.resource_type
)
SELECT resource_type, cutoff FROM per_type
UNION ALL
SELECT '*', CASE WHEN count(*) FILTER (WHERE cutoff IS NULL) > 0 THEN NULL ELSE arg_min(cutoff, cutoff_at) END
FROM per_type
