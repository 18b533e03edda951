-- Ledger rows and whether each matches an unfiltered request in updated mode.
WITH d AS (
  SELECT export_seq, context, unnest(json_keys(context, '$.done')) AS resource_type
  FROM export_contexts
), l AS (
  SELECT export_seq, resource_type,
    coalesce(CAST(json_extract(json_extract(context, '$.filters'), '$."' || resource_type || '"') AS VARCHAR[]), []) AS filters,
    json_extract_string(context, '$.sinceMode') AS since_mode,
    NOT list_contains(coalesce(CAST(json_extract(context, '$.sinceResources') AS VARCHAR[]), []), resource_type) AS is_full
  FROM d
)
SELECT export_seq, resource_type, is_full,
  (since_mode IS NULL OR since_mode = 'updated') AND len(filters) = 0 AS matches
FROM l
