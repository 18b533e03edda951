-- Patient, Condition, laboratory Observation and MedicationRequest records of the patient
-- members of Groups whose id ends in '00' and who have a Patient record.
WITH cohort AS (
  SELECT DISTINCT regexp_extract(r, '^Patient/([^/]+)(/_history/[^/]*)?$', 1) AS patient_id
  FROM (SELECT unnest(json_extract_string(body, '$.member[*].entity.reference')) AS r
        FROM server_records WHERE resource_type = 'Group' AND ends_with(json_extract_string(body, '$.id'), '00'))
  WHERE regexp_matches(r, '^Patient/([^/]+)(/_history/[^/]*)?$')
    AND regexp_extract(r, '^Patient/([^/]+)(/_history/[^/]*)?$', 1) IN (
      SELECT json_extract_string(body, '$.id') FROM server_records WHERE resource_type = 'Patient')
), r AS (
  SELECT ref, resource_type, body, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id
  FROM server_records WHERE resource_type IN ('Patient', 'Condition', 'Observation', 'MedicationRequest')
)
SELECT ref, resource_type, patient_id FROM r
WHERE patient_id IN (SELECT patient_id FROM cohort)
  AND (resource_type <> 'Observation'
       OR coalesce(list_contains(json_extract_string(body, '$.category[*].coding[*].code'), 'laboratory'), false))
