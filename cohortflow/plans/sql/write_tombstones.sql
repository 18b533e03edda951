-- One deletion transaction Bundle per distinct (export, 'Type/id') deleted in the archive.
WITH e AS (
  SELECT export_seq, unnest(json_extract(line, '$.entry[*]')) AS e
  FROM export_lines
  WHERE regexp_matches(file_path, '(^|/)deleted/') AND json_valid(line)
    AND json_extract_string(line, '$.resourceType') = 'Bundle'
), d AS (
  SELECT DISTINCT export_seq, json_extract_string(e, '$.request.url') AS url
  FROM e WHERE json_extract_string(e, '$.request.method') = 'DELETE'
)
SELECT export_seq, url,
  '{"resourceType":"Bundle","type":"transaction","entry":[{"request":{"method":"DELETE","url":' || to_json(url) || '}}]}' AS bundle
FROM d
