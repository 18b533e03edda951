-- Declared patient-linked records (default Observation categories) of patients named by a
-- trimmed .txt roster line or an untrimmed MRN cell of a .csv roster.
WITH declared AS (
  SELECT DISTINCT unnest(json_extract_string(r.value, '$.resource[*].type')) AS t
  FROM server_capabilities, json_each(statement, '$.rest') r
  WHERE json_extract_string(r.value, '$.mode') = 'server'
), hdr AS (
  SELECT roster_file,
    list_position(list_transform(string_split(line, ','), lambda x: lower(trim(x))), 'mrn') AS pos
  FROM roster_lines WHERE lower(roster_file) LIKE '%.csv' AND line_no = 1
), cells AS (
  SELECT DISTINCT string_split(l.line, ',')[h.pos] AS mrn
  FROM roster_lines l JOIN hdr h USING (roster_file) WHERE l.line_no > 1 AND h.pos > 0
), ids AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS id FROM roster_lines WHERE lower(roster_file) LIKE '%.txt'
), pts AS (
  SELECT json_extract_string(body, '$.id') AS patient_id, body FROM server_records WHERE resource_type = 'Patient'
), cohort AS (
  SELECT patient_id FROM pts WHERE patient_id IN (SELECT id FROM ids WHERE id <> '')
  UNION
  SELECT patient_id FROM (SELECT patient_id, unnest(json_extract(body, '$.identifier[*]')) AS ident FROM pts)
  WHERE json_extract_string(ident, '$.system') = 'urn:oid:1.2.840.99999.7.1'
    AND json_extract_string(ident, '$.value') IN (SELECT mrn FROM cells WHERE mrn <> '')
), r AS (
  SELECT resource_type, json_extract_string(body, '$.id') AS id, body, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id
  FROM server_records
  WHERE resource_type IN ('Patient','Encounter','AllergyIntolerance','Condition','Device','DiagnosticReport',
    'DocumentReference','EpisodeOfCare','Immunization','MedicationDispense','MedicationRequest','Observation',
    'Procedure','ServiceRequest') AND resource_type IN (SELECT t FROM declared)
)
SELECT resource_type, id, patient_id FROM r
WHERE patient_id IN (SELECT patient_id FROM cohort)
  AND (resource_type <> 'Observation' OR coalesce(list_has_any(json_extract_string(body, '$.category[*].coding[*].code'),
       ['social-history','vital-signs','imaging','laboratory','survey','exam','procedure','therapy','activity']), false))
