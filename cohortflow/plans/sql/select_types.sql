-- Records of the 14 patient-linked types that the capability statement declares.
WITH declared AS (
  SELECT DISTINCT unnest(json_extract_string(r.value, '$.resource[*].type')) AS t
  FROM server_capabilities, json_each(statement, '$.rest') r
  WHERE json_extract_string(r.value, '$.mode') = 'server'
)
SELECT ref, resource_type FROM server_records
WHERE resource_type IN ('Patient','Encounter','AllergyIntolerance','Condition','Device','DiagnosticReport',
  'DocumentReference','EpisodeOfCare','Immunization','MedicationDispense','MedicationRequest','Observation',
  'Procedure','ServiceRequest')
  AND resource_type IN (SELECT t FROM declared)
