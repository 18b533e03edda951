-- Distinct messages of issues of OperationOutcome lines under error/ folders.
WITH o AS (
  SELECT unnest(json_extract(line, '$.issue[*]')) AS i
  FROM export_lines
  WHERE regexp_matches(file_path, '(^|/)error/') AND json_valid(line)
    AND json_extract_string(line, '$.resourceType') = 'OperationOutcome'
)
SELECT DISTINCT coalesce(json_extract_string(i, '$.severity') IN ('fatal', 'error'), false) AS fatal,
  coalesce(nullif(json_extract_string(i, '$.diagnostics'), ''), nullif(json_extract_string(i, '$.details.text'), ''),
           nullif(json_extract_string(i, '$.code'), '')) AS message
FROM o
WHERE message IS NOT NULL
