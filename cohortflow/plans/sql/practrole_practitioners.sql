-- Practitioners named by PractitionerRole records, with presence and the number of roles.
WITH k AS (
  SELECT ref AS source_ref,
    regexp_replace(json_extract_string(body, '$.practitioner.reference'), '/_history/[^/]*$', '') AS target_ref
  FROM server_records WHERE resource_type = 'PractitionerRole'
)
SELECT target_ref, target_ref IN (SELECT ref FROM server_records) AS found, count(DISTINCT source_ref) AS n_roles
FROM k WHERE starts_with(target_ref, 'Practitioner/') GROUP BY target_ref
