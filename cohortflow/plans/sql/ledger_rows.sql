-- One row per export and type in its done map, with the context's settings for that type.
WITH d AS (
  SELECT export_seq, folder, context, unnest(json_keys(context, '$.done')) AS resource_type
  FROM export_contexts
)
SELECT export_seq, folder,
  regexp_extract(folder, '^[^.]*\.(.*)$', 1) AS nickname,
  resource_type,
  list_sort(coalesce(CAST(json_extract(json_extract(context, '$.filters'), '$."' || resource_type || '"') AS VARCHAR[]), [])) AS filters,
  json_extract_string(context, '$.since') AS since,
  json_extract_string(context, '$.sinceMode') AS since_mode,
  NOT list_contains(coalesce(CAST(json_extract(context, '$.sinceResources') AS VARCHAR[]), []), resource_type) AS is_full,
  timezone('UTC', CAST(json_extract_string(json_extract(context, '$.done'), '$."' || resource_type || '"') AS TIMESTAMPTZ)) AS done_at,
  CAST(json_extract(context, '$.complete') AS BOOLEAN) AS complete
FROM d
