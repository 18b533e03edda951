-- EpisodeOfCare keys named by documents, encounters and dispenses, with presence and sources.
WITH e AS (
  SELECT ref AS source_ref, unnest(json_extract_string(body, '$.context.encounter[*].reference')) AS r
  FROM server_records WHERE resource_type = 'DocumentReference'
  UNION ALL
  SELECT ref, unnest(json_extract_string(body, '$.episodeOfCare[*].reference'))
  FROM server_records WHERE resource_type = 'Encounter'
  UNION ALL
  SELECT ref, json_extract_string(body, '$.context.reference')
  FROM server_records WHERE resource_type = 'MedicationDispense'
), k AS (
  SELECT source_ref, regexp_replace(r, '/_history/[^/]*$', '') AS target_ref FROM e WHERE starts_with(r, 'EpisodeOfCare/')
)
SELECT target_ref, target_ref IN (SELECT ref FROM server_records) AS found, count(DISTINCT source_ref) AS n_sources
FROM k GROUP BY target_ref
