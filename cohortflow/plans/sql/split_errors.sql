-- Non-blank NDJSON lines split into resources and errors (OperationOutcomes and unreadable lines).
WITH l AS (
  SELECT file_path, line_no, line,
    CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS readable
  FROM export_lines
  WHERE (ends_with(file_path, '.ndjson') OR ends_with(file_path, '.ndjson.gz')) AND trim(line) <> ''
)
SELECT file_path, line_no,
  CASE WHEN NOT readable OR json_extract_string(line, '$.resourceType') = 'OperationOutcome' THEN 'error' ELSE 'resource' END AS kind,
  CASE WHEN NOT readable THEN 'error'
       WHEN json_extract_string(line, '$.resourceType') = 'OperationOutcome' THEN json_extract_string(line, '$.issue[0].severity') END AS severity,
  CASE WHEN NOT readable THEN 'exception'
       WHEN json_extract_string(line, '$.resourceType') = 'OperationOutcome' THEN json_extract_string(line, '$.issue[0].code') END AS code
FROM l
