-- Ledger rows not superseded by a newer full unfiltered export of the type, nor (when
-- filtered) by newer full exports whose filters together cover all of theirs.
WITH d AS (
  SELECT export_seq, context, unnest(json_keys(context, '$.done')) AS resource_type
  FROM export_contexts
), l AS (
  SELECT export_seq, resource_type,
    coalesce(CAST(json_extract(json_extract(context, '$.filters'), '$."' || resource_type || '"') AS VARCHAR[]), []) AS filters,
    NOT list_contains(coalesce(CAST(json_extract(context, '$.sinceResources') AS VARCHAR[]), []), resource_type) AS is_full
  FROM d
), s AS (
  SELECT e.export_seq, e.resource_type, e.filters,
    coalesce(bool_or(n.is_full AND len(n.filters) = 0), false) AS by_unfiltered,
    coalesce(flatten(list(n.filters) FILTER (WHERE n.is_full)), []) AS newer_filters
  FROM l e LEFT JOIN l n ON n.resource_type = e.resource_type AND n.export_seq > e.export_seq
  GROUP BY e.export_seq, e.resource_type, e.filters
)
SELECT export_seq, resource_type FROM s
WHERE NOT by_unfiltered
  AND NOT (len(filters) > 0 AND len(list_filter(filters, lambda x: NOT list_contains(newer_filters, x))) = 0)
