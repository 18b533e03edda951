-- Tombstones of export 6 (all 14 types in full, unfiltered, no since mode): ids of matching
-- earlier exports from the last full one on, minus the ids of export 6.
WITH rl AS (
  SELECT export_seq, json_extract_string(line, '$.resourceType') AS resource_type,
         json_extract_string(line, '$.id') AS id
  FROM export_lines
  WHERE NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
), d AS (
  SELECT export_seq, context, unnest(json_keys(context, '$.done')) AS resource_type
  FROM export_contexts
), l AS (
  SELECT export_seq, resource_type,
    coalesce(CAST(json_extract(json_extract(context, '$.filters'), '$."' || resource_type || '"') AS VARCHAR[]), []) AS filters,
    json_extract_string(context, '$.sinceMode') AS since_mode,
    NOT list_contains(coalesce(CAST(json_extract(context, '$.sinceResources') AS VARCHAR[]), []), resource_type) AS is_full
  FROM d
), req AS (
  SELECT resource_type, filters AS req_filters, since_mode AS req_mode FROM l WHERE export_seq = 6 AND is_full
), m AS (
  SELECT l.*, req.req_filters FROM l JOIN req USING (resource_type)
  WHERE l.export_seq < 6
    AND (req.req_mode IS NULL OR l.since_mode IS NULL OR l.since_mode = req.req_mode)
    AND ((len(l.filters) = 0 AND len(req.req_filters) = 0)
         OR (len(req.req_filters) > 0 AND len(list_filter(req.req_filters, lambda x: NOT list_contains(l.filters, x))) = 0))
), lf AS (
  SELECT resource_type, max(export_seq) FILTER (WHERE is_full) AS last_full FROM m GROUP BY resource_type
), chosen AS (
  SELECT m.export_seq, m.resource_type, list_sort(m.filters) <> list_sort(m.req_filters) AS narrowed
  FROM m JOIN lf USING (resource_type)
  WHERE lf.last_full IS NULL OR m.export_seq >= lf.last_full
), earlier AS (
  SELECT rl.resource_type, rl.id, bool_and(chosen.narrowed) AS narrowed
  FROM rl JOIN chosen USING (export_seq, resource_type)
  GROUP BY rl.resource_type, rl.id
)
SELECT resource_type, id, narrowed FROM earlier
WHERE (resource_type, id) NOT IN (SELECT (resource_type, id) FROM rl WHERE export_seq = 6)
