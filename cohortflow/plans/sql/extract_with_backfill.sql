-- Condition, Observation and MedicationRequest rows updated after 2023-04-03T04:30:00Z, or of
-- patients new in export 7 (backfill when kept only for that).
WITH r AS (
  SELECT ref, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id,
    replace(json_extract_string(body, '$.meta.lastUpdated'), ':60', ':59') AS u
  FROM server_records WHERE resource_type IN ('Condition', 'Observation', 'MedicationRequest')
), f AS (
  SELECT ref, patient_id,
    coalesce(try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ) > TIMESTAMPTZ '2023-04-03 04:30:00+00', false) AS after,
    coalesce(patient_id IN (SELECT patient_id FROM export_new_patients WHERE export_seq = 7), false) AS is_new
  FROM r
)
SELECT ref, patient_id, is_new AND NOT after AS backfill FROM f WHERE after OR is_new
