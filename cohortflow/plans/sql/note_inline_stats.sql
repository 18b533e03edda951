-- Attachments and source rows per inline task and status; a note without attachments is one
-- ignored item.
WITH a AS (
  SELECT ref AS source_ref, 'dxr-inline' AS task, unnest(CASE WHEN len(coalesce(json_extract(body, '$.presentedForm[*]'), [])) = 0 THEN [NULL::JSON] ELSE json_extract(body, '$.presentedForm[*]') END) AS att
  FROM server_records WHERE resource_type = 'DiagnosticReport'
  UNION ALL
  SELECT ref, 'doc-inline', unnest(CASE WHEN len(coalesce(json_extract(body, '$.content[*].attachment'), [])) = 0 THEN [NULL::JSON] ELSE json_extract(body, '$.content[*].attachment') END)
  FROM server_records WHERE resource_type = 'DocumentReference'
), c AS (
  SELECT source_ref, task, att, json_extract_string(att, '$.contentType') AS ct,
         lower(trim(split_part(json_extract_string(att, '$.contentType'), ';', 1))) AS mime,
         json_extract_string(att, '$.url') AS url,
         coalesce(list_contains(json_keys(att), 'data'), false) AS has_data
  FROM a
), blobs AS (
  SELECT url, content_type FROM blob_store
  UNION ALL
  SELECT 'Binary/' || json_extract_string(body, '$.id'), json_extract_string(body, '$.contentType')
  FROM server_records WHERE resource_type = 'Binary'
), f AS (
  SELECT reference, bool_or(retryable) AS retryable FROM fetch_failures GROUP BY reference
), s AS (
  SELECT c.source_ref, c.task,
    CASE WHEN c.att IS NULL THEN 'ignored'
         WHEN c.ct IS NULL OR c.mime NOT IN ('text/plain', 'text/html', 'application/xhtml+xml') THEN 'ignored'
         WHEN c.has_data THEN 'already_done'
         WHEN c.url IS NULL THEN 'ignored'
         WHEN b.url IS NULL AND coalesce(f.retryable, false) THEN 'retry_error'
         WHEN b.url IS NULL THEN 'fatal_error'
         WHEN coalesce(lower(trim(split_part(b.content_type, ';', 1))) <> c.mime, true) THEN 'fatal_error'
         ELSE 'newly_done' END AS status
  FROM c LEFT JOIN blobs b ON b.url = c.url LEFT JOIN f ON f.reference = c.url
)
SELECT task, status, count(*) AS items, count(DISTINCT source_ref) AS source_rows
FROM s GROUP BY task, status
