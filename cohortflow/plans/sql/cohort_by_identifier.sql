-- Patients whose record number (identifier system urn:oid:1.2.840.99999.7.1) is an untrimmed
-- cell of the MRN column of a .csv roster.
WITH hdr AS (
  SELECT roster_file,
         coalesce(nullif(list_position(list_transform(string_split(line, ','), lambda x: lower(trim(x))), 'mrn'), 0),
                  nullif(list_position(list_transform(string_split(line, ','), lambda x: lower(trim(x))), 'id'), 0)) AS pos
  FROM roster_lines WHERE lower(roster_file) LIKE '%.csv' AND line_no = 1
), cells AS (
  SELECT DISTINCT string_split(l.line, ',')[h.pos] AS mrn
  FROM roster_lines l JOIN hdr h USING (roster_file) WHERE l.line_no > 1
), idents AS (
  SELECT json_extract_string(body, '$.id') AS patient_id, unnest(json_extract(body, '$.identifier[*]')) AS ident
  FROM server_records WHERE resource_type = 'Patient'
)
SELECT patient_id, min(json_extract_string(ident, '$.value')) AS mrn
FROM idents
WHERE json_extract_string(ident, '$.system') = 'urn:oid:1.2.840.99999.7.1'
  AND json_extract_string(ident, '$.value') IN (SELECT mrn FROM cells WHERE mrn <> '')
GROUP BY patient_id
