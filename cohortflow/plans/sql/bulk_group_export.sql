-- Declared patient-linked records of Groups ending in '01': default Observation categories,
-- created after 2023-01-01 by hi(creation field); types without one pass whole.
WITH declared AS (
  SELECT DISTINCT unnest(json_extract_string(r.value, '$.resource[*].type')) AS t
  FROM server_capabilities, json_each(statement, '$.rest') r
  WHERE json_extract_string(r.value, '$.mode') = 'server'
), cohort AS (
  SELECT DISTINCT regexp_extract(r, '^Patient/([^/]+)(/_history/[^/]*)?$', 1) AS patient_id
  FROM (SELECT unnest(json_extract_string(body, '$.member[*].entity.reference')) AS r
        FROM server_records WHERE resource_type = 'Group' AND ends_with(json_extract_string(body, '$.id'), '01'))
  WHERE regexp_matches(r, '^Patient/([^/]+)(/_history/[^/]*)?$')
), r AS (
  SELECT ref, resource_type, body, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id,
    replace(CASE resource_type
      WHEN 'AllergyIntolerance' THEN json_extract_string(body, '$.recordedDate')
      WHEN 'Condition' THEN json_extract_string(body, '$.recordedDate')
      WHEN 'DiagnosticReport' THEN json_extract_string(body, '$.issued')
      WHEN 'Observation' THEN json_extract_string(body, '$.issued')
      WHEN 'DocumentReference' THEN json_extract_string(body, '$.date')
      WHEN 'MedicationRequest' THEN json_extract_string(body, '$.authoredOn')
      WHEN 'ServiceRequest' THEN json_extract_string(body, '$.authoredOn')
    END, ':60', ':59') AS c
  FROM server_records
  WHERE resource_type IN ('Patient','Encounter','AllergyIntolerance','Condition','Device','DiagnosticReport',
    'DocumentReference','EpisodeOfCare','Immunization','MedicationDispense','MedicationRequest','Observation',
    'Procedure','ServiceRequest') AND resource_type IN (SELECT t FROM declared)
), h AS (
  SELECT *, CASE
      WHEN regexp_full_match(c, '\d{4}') THEN CAST(CAST(c || '-01-01' AS DATE) + INTERVAL 1 YEAR AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN CAST(try_cast(c || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN CAST(try_cast(c AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      ELSE timezone('UTC', try_cast(CASE
        WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN c || '+14:00'
        WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN c
      END AS TIMESTAMPTZ)) END AS hi
  FROM r
)
SELECT ref, resource_type, patient_id FROM h
WHERE patient_id IN (SELECT patient_id FROM cohort)
  AND (resource_type <> 'Observation' OR coalesce(list_has_any(json_extract_string(body, '$.category[*].coding[*].code'),
       ['social-history','vital-signs','imaging','laboratory','survey','exam','procedure','therapy','activity']), false))
  AND (resource_type NOT IN ('AllergyIntolerance','Condition','DiagnosticReport','Observation','DocumentReference','MedicationRequest','ServiceRequest')
       OR coalesce(hi > TIMESTAMP '2023-01-01 00:00:00', false))
