-- DELETE entries of Bundle lines from files that bulk manifests list under deleted.
WITH m AS (
  SELECT manifest_url, body,
    replace(json_extract_string(body, '$.transactionTime'), ':60', ':59') AS u
  FROM bulk_manifests
), t AS (
  SELECT body, coalesce(try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS ts
  FROM m
), f AS (
  SELECT ts, unnest(json_extract_string(body, '$.deleted[*].url')) AS url FROM t
), e AS (
  SELECT l.export_seq, f.ts, unnest(json_extract(l.line, '$.entry[*]')) AS e
  FROM f JOIN export_lines l ON l.source_url = f.url
  WHERE json_valid(l.line) AND json_extract_string(l.line, '$.resourceType') = 'Bundle'
)
SELECT export_seq,
  nullif(split_part(json_extract_string(e, '$.request.url'), '/', 1), '') AS resource_type,
  nullif(regexp_extract(json_extract_string(e, '$.request.url'), '^[^/]+/(.+)$', 1), '') AS id,
  timezone('UTC', ts) AS transaction_time
FROM e WHERE json_extract_string(e, '$.request.method') = 'DELETE'
