-- Resource lines of every file a bulk manifest lists, with its transaction time (UTC, or
-- 2024-07-01T00:00:00Z when unparseable).
WITH m AS (
  SELECT manifest_url, body,
    replace(json_extract_string(body, '$.transactionTime'), ':60', ':59') AS u
  FROM bulk_manifests
), t AS (
  SELECT manifest_url, body, coalesce(try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS ts
  FROM m
), f AS (
  SELECT manifest_url, ts, 'output' AS list_name, unnest(json_extract_string(body, '$.output[*].url')) AS url FROM t
  UNION ALL
  SELECT manifest_url, ts, 'error', unnest(json_extract_string(body, '$.error[*].url')) FROM t
  UNION ALL
  SELECT manifest_url, ts, 'deleted', unnest(json_extract_string(body, '$.deleted[*].url')) FROM t
)
SELECT f.manifest_url, f.list_name, json_extract_string(l.line, '$.resourceType') AS resource_type,
  json_extract_string(l.line, '$.id') AS id, timezone('UTC', f.ts) AS transaction_time
FROM f JOIN export_lines l ON l.source_url = f.url
WHERE CASE WHEN json_valid(l.line) AND json_type(l.line) = 'OBJECT'
           THEN json_type(l.line, '$.resourceType') = 'VARCHAR' ELSE false END
