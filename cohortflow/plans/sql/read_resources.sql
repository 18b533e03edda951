-- NDJSON lines that are JSON objects with a string resourceType, typed from their content.
SELECT export_seq, file_path, line_no,
  json_extract_string(line, '$.resourceType') AS resource_type,
  json_extract_string(line, '$.id') AS id,
  CASE WHEN split_part(regexp_extract(file_path, '[^/]+$'), '.', 2) IN ('referenced', 'results', 'members', 'searched')
       THEN split_part(regexp_extract(file_path, '[^/]+$'), '.', 2) ELSE 'export' END AS origin
FROM export_lines
WHERE (ends_with(file_path, '.ndjson') OR ends_with(file_path, '.ndjson.gz'))
  AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
           THEN json_type(line, '$.resourceType') = 'VARCHAR' ELSE false END
