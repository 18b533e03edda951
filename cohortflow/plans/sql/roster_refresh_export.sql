-- Records of the patients on the CSV rosters: all of new and merged ones, the others' updated since
-- 2024-02-12T09:10:00Z; and the patients of export 6 who are off the rosters.
WITH hdr AS (
  SELECT roster_file,
         coalesce(nullif(list_position(list_transform(string_split(line, ','), lambda x: lower(trim(x))), 'id'), 0),
                  nullif(list_position(list_transform(string_split(line, ','), lambda x: lower(trim(x))), 'mrn'), 0)) AS pos
  FROM roster_lines WHERE lower(roster_file) LIKE '%.csv' AND line_no = 1
), cells AS (
  SELECT DISTINCT string_split(l.line, ',')[h.pos] AS mrn
  FROM roster_lines l JOIN hdr h USING (roster_file) WHERE l.line_no > 1
), idents AS (
  SELECT json_extract_string(body, '$.id') AS patient_id, unnest(json_extract(body, '$.identifier[*]')) AS ident
  FROM server_records WHERE resource_type = 'Patient'
), cohort AS (
  SELECT DISTINCT patient_id FROM idents
  WHERE json_extract_string(ident, '$.system') = 'urn:oid:1.2.840.99999.7.1'
    AND json_extract_string(ident, '$.value') IN (SELECT mrn FROM cells WHERE mrn <> '')
), rl AS (
  SELECT export_seq, json_extract_string(line, '$.resourceType') AS resource_type,
         json_extract_string(line, '$.id') AS id, line
  FROM export_lines
  WHERE NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
    AND export_seq = 6 AND json_extract_string(line, '$.resourceType') = 'Patient'
), replaced AS (
  SELECT id AS patient_id, regexp_replace(substr(json_extract_string(l, '$.other.reference'), 9), '/_history/[^/]*$', '') AS replaced_id
  FROM (SELECT json_extract_string(body, '$.id') AS id, unnest(json_extract(body, '$.link[*]')) AS l FROM server_records WHERE resource_type = 'Patient')
  WHERE json_extract_string(l, '$.type') = 'replaces' AND starts_with(json_extract_string(l, '$.other.reference'), 'Patient/')
), replaced_before AS (
  SELECT id AS patient_id, regexp_replace(substr(json_extract_string(l, '$.other.reference'), 9), '/_history/[^/]*$', '') AS replaced_id
  FROM (SELECT id AS id, unnest(json_extract(line, '$.link[*]')) AS l FROM rl)
  WHERE json_extract_string(l, '$.type') = 'replaces' AND starts_with(json_extract_string(l, '$.other.reference'), 'Patient/')
), new AS (
  SELECT patient_id FROM cohort WHERE patient_id NOT IN (SELECT id FROM rl)
  UNION SELECT patient_id FROM (SELECT * FROM replaced EXCEPT SELECT * FROM replaced_before)
), params AS (
  SELECT json_extract_string(r, '$.type') AS resource_type,
         coalesce(json_extract_string(r, '$.searchParam[*].name'), []) AS names
  FROM (SELECT unnest(json_extract(x, '$.resource[*]')) AS r
        FROM (SELECT unnest(json_extract(statement, '$.rest[*]')) AS x FROM server_capabilities)
        WHERE json_extract_string(x, '$.mode') = 'server')
), r AS (
  SELECT resource_type, json_extract_string(body, '$.id') AS id, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id,
    replace(json_extract_string(body, '$.meta.lastUpdated'), ':60', ':59') AS u
  FROM server_records WHERE resource_type IN ('Patient', 'Encounter', 'AllergyIntolerance', 'Condition', 'Device', 'DiagnosticReport', 'DocumentReference',
    'EpisodeOfCare', 'Immunization', 'MedicationDispense', 'MedicationRequest', 'Observation', 'Procedure', 'ServiceRequest')
    AND resource_type IN (SELECT resource_type FROM params)
), f AS (
  SELECT resource_type, id, patient_id,
    CASE WHEN resource_type = 'Patient' THEN 'patient'
         WHEN patient_id IN (SELECT patient_id FROM new) THEN 'history'
         WHEN try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ) > TIMESTAMPTZ '2024-02-12 09:10:00+00' THEN 'updated' END AS reason
  FROM r WHERE patient_id IN (SELECT patient_id FROM cohort)
)
SELECT * FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'Patient', id, id, 'removed' FROM rl WHERE id NOT IN (SELECT patient_id FROM cohort)
