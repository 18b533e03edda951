-- Note attachments with their status after the MIME, data and url checks.
WITH a AS (
  SELECT ref AS source_ref, unnest(json_extract(body, '$.presentedForm[*]')) AS att,
         generate_subscripts(json_extract(body, '$.presentedForm[*]'), 1) - 1 AS pos
  FROM server_records WHERE resource_type = 'DiagnosticReport'
  UNION ALL
  SELECT ref, unnest(json_extract(body, '$.content[*].attachment')),
         generate_subscripts(json_extract(body, '$.content[*].attachment'), 1) - 1
  FROM server_records WHERE resource_type = 'DocumentReference'
), c AS (
  SELECT source_ref, pos, json_extract_string(att, '$.contentType') AS ct,
         lower(trim(split_part(json_extract_string(att, '$.contentType'), ';', 1))) AS mime,
         json_extract_string(att, '$.url') AS url,
         list_contains(json_keys(att), 'data') AS has_data
  FROM a
)
SELECT source_ref, CAST(pos AS INTEGER) AS pos, mime, url,
  CASE WHEN ct IS NULL OR mime NOT IN ('text/plain', 'text/html', 'application/xhtml+xml') THEN 'ignored'
       WHEN has_data THEN 'already_done'
       WHEN url IS NULL THEN 'ignored'
       ELSE 'pending' END AS status
FROM c
