-- Non-empty references at the medication and episode rule paths, with array positions.
WITH s AS (
  SELECT 'med' AS task, ref AS source_ref, resource_type || '.medicationReference' AS path, 0 AS pos,
         json_extract_string(body, '$.medicationReference.reference') AS reference
  FROM server_records WHERE resource_type IN ('MedicationRequest', 'MedicationDispense')
  UNION ALL
  SELECT 'episode', ref, 'MedicationDispense.context', 0, json_extract_string(body, '$.context.reference')
  FROM server_records WHERE resource_type = 'MedicationDispense'
  UNION ALL
  SELECT 'episode', ref, 'Encounter.episodeOfCare[]',
         generate_subscripts(json_extract(body, '$.episodeOfCare[*]'), 1) - 1,
         json_extract_string(unnest(json_extract(body, '$.episodeOfCare[*]')), '$.reference')
  FROM server_records WHERE resource_type = 'Encounter'
  UNION ALL
  SELECT 'episode', ref, 'DocumentReference.context.encounter[]',
         generate_subscripts(json_extract(body, '$.context.encounter[*]'), 1) - 1,
         json_extract_string(unnest(json_extract(body, '$.context.encounter[*]')), '$.reference')
  FROM server_records WHERE resource_type = 'DocumentReference'
)
SELECT task, source_ref, path, CAST(pos AS INTEGER) AS pos, reference FROM s
WHERE reference IS NOT NULL AND reference <> ''
