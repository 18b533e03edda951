-- Per export, server PractitionerRoles pointing at the export's Practitioners that no
-- PractitionerRole.searched line of that export already names.
WITH rl AS (
  SELECT export_seq, file_path, json_extract_string(line, '$.resourceType') AS resource_type,
         json_extract_string(line, '$.id') AS id, line
  FROM export_lines
  WHERE NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
), held AS (
  SELECT DISTINCT export_seq, id AS practitioner_id FROM rl WHERE resource_type = 'Practitioner'
), searched AS (
  SELECT DISTINCT export_seq,
    regexp_extract(regexp_replace(json_extract_string(line, '$.practitioner.reference'), '/_history/[^/]*$', ''), '^Practitioner/(.*)$', 1) AS practitioner_id
  FROM rl
  WHERE resource_type = 'PractitionerRole' AND split_part(regexp_extract(file_path, '[^/]+$'), '.', 2) = 'searched'
    AND starts_with(json_extract_string(line, '$.practitioner.reference'), 'Practitioner/')
), roles AS (
  SELECT json_extract_string(body, '$.id') AS role_id,
    regexp_extract(regexp_replace(json_extract_string(body, '$.practitioner.reference'), '/_history/[^/]*$', ''), '^Practitioner/(.*)$', 1) AS practitioner_id
  FROM server_records
  WHERE resource_type = 'PractitionerRole' AND starts_with(json_extract_string(body, '$.practitioner.reference'), 'Practitioner/')
)
SELECT h.export_seq, h.practitioner_id, r.role_id
FROM held h JOIN roles r USING (practitioner_id)
WHERE NOT EXISTS (SELECT 1 FROM searched s WHERE s.export_seq = h.export_seq AND s.practitioner_id = h.practitioner_id)
