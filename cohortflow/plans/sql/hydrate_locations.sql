-- Locations named by the nine location paths, and all their partOf ancestors.
WITH RECURSIVE named AS (
  SELECT json_extract_string(body, '$.location.reference') AS r FROM server_records WHERE resource_type IN ('Device', 'Immunization', 'Procedure')
  UNION ALL SELECT json_extract_string(body, '$.subject.reference') FROM server_records WHERE resource_type IN ('DiagnosticReport', 'Observation', 'ServiceRequest')
  UNION ALL SELECT json_extract_string(body, '$.hospitalization.origin.reference') FROM server_records WHERE resource_type = 'Encounter'
  UNION ALL SELECT json_extract_string(body, '$.hospitalization.destination.reference') FROM server_records WHERE resource_type = 'Encounter'
  UNION ALL SELECT unnest(json_extract_string(body, '$.location[*].location.reference')) FROM server_records WHERE resource_type = 'Encounter'
  UNION ALL SELECT json_extract_string(body, '$.location.reference') FROM server_records WHERE resource_type = 'MedicationDispense'
  UNION ALL SELECT json_extract_string(body, '$.destination.reference') FROM server_records WHERE resource_type = 'MedicationDispense'
  UNION ALL SELECT unnest(json_extract_string(body, '$.location[*].reference')) FROM server_records WHERE resource_type = 'PractitionerRole'
  UNION ALL SELECT unnest(json_extract_string(body, '$.locationReference[*].reference')) FROM server_records WHERE resource_type = 'ServiceRequest'
), direct AS (
  SELECT DISTINCT regexp_replace(r, '/_history/[^/]*$', '') AS node FROM named WHERE starts_with(r, 'Location/')
), edges AS (
  SELECT ref AS src, regexp_replace(json_extract_string(body, '$.partOf.reference'), '/_history/[^/]*$', '') AS dst
  FROM server_records WHERE resource_type = 'Location' AND starts_with(json_extract_string(body, '$.partOf.reference'), 'Location/')
), reach(node, depth) AS (
  SELECT node, 0 FROM direct
  UNION
  SELECT e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.node WHERE r.depth < 64
)
SELECT node AS target_ref, node IN (SELECT ref FROM server_records) AS found, min(depth) = 0 AS direct
FROM reach GROUP BY node
