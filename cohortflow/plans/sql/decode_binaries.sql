-- Binary records as blobs keyed 'Binary/<id>' with decoded bytes (empty when data is absent).
SELECT 'Binary/' || json_extract_string(body, '$.id') AS url,
  json_extract_string(body, '$.contentType') AS content_type,
  from_base64(coalesce(json_extract_string(body, '$.data'), '')) AS content
FROM server_records WHERE resource_type = 'Binary'
