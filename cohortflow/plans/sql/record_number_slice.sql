-- Counts for the CSV record numbers: patients, their Encounters and MedicationRequests updated
-- after 2000-01-01, and the held and dangling Medications those requests name.
WITH hdr AS (
  SELECT roster_file,
    coalesce(nullif(list_position(list_transform(string_split(line, ','), lambda x: lower(trim(x))), 'mrn'), 0),
             nullif(list_position(list_transform(string_split(line, ','), lambda x: lower(trim(x))), 'id'), 0)) AS pos
  FROM roster_lines WHERE lower(roster_file) LIKE '%.csv' AND line_no = 1
), cells AS (
  SELECT DISTINCT string_split(l.line, ',')[h.pos] AS mrn
  FROM roster_lines l JOIN hdr h USING (roster_file) WHERE l.line_no > 1
), cohort AS (
  SELECT DISTINCT patient_id FROM (
    SELECT json_extract_string(body, '$.id') AS patient_id, unnest(json_extract(body, '$.identifier[*]')) AS ident
    FROM server_records WHERE resource_type = 'Patient')
  WHERE json_extract_string(ident, '$.system') = 'urn:oid:1.2.840.99999.7.1'
    AND json_extract_string(ident, '$.value') IN (SELECT mrn FROM cells WHERE mrn <> '')
), r AS (
  SELECT ref, resource_type, body, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id,
    replace(json_extract_string(body, '$.meta.lastUpdated'), ':60', ':59') AS u
  FROM server_records WHERE resource_type IN ('Patient', 'Encounter', 'MedicationRequest')
), chosen AS (
  SELECT * FROM r
  WHERE patient_id IN (SELECT patient_id FROM cohort)
    AND (resource_type = 'Patient' OR coalesce(try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ) > TIMESTAMPTZ '2000-01-01 00:00:00+00', false))
), meds AS (
  SELECT DISTINCT regexp_replace(json_extract_string(body, '$.medicationReference.reference'), '/_history/[^/]*$', '') AS ref
  FROM chosen WHERE resource_type = 'MedicationRequest'
    AND starts_with(json_extract_string(body, '$.medicationReference.reference'), 'Medication/')
)
SELECT resource_type, 'export' AS origin, count(*) AS n FROM chosen GROUP BY resource_type
UNION ALL
SELECT 'Medication', CASE WHEN ref IN (SELECT ref FROM server_records WHERE resource_type = 'Medication') THEN 'referenced' ELSE 'dangling' END, count(*)
FROM meds GROUP BY 2
