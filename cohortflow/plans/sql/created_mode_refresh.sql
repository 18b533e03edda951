-- Declared patient-linked records created since their type's last unfiltered export in created mode;
-- types whose creation date has no declared search parameter come whole.
WITH fields(resource_type, field, param) AS (
  VALUES ('AllergyIntolerance', 'recordedDate', 'date'), ('Condition', 'recordedDate', 'recorded-date'),
    ('DiagnosticReport', 'issued', 'issued'), ('Observation', 'issued', 'issued'), ('DocumentReference', 'date', 'date'),
    ('MedicationRequest', 'authoredOn', 'authoredon'), ('ServiceRequest', 'authoredOn', 'authored')
), params AS (
  SELECT json_extract_string(r, '$.type') AS resource_type,
         coalesce(json_extract_string(r, '$.searchParam[*].name'), []) AS names
  FROM (SELECT unnest(json_extract(x, '$.resource[*]')) AS r
        FROM (SELECT unnest(json_extract(statement, '$.rest[*]')) AS x FROM server_capabilities)
        WHERE json_extract_string(x, '$.mode') = 'server')
), done AS (
  SELECT context, unnest(json_keys(context, '$.done')) AS resource_type FROM export_contexts
  WHERE coalesce(json_extract_string(context, '$.sinceMode'), 'created') = 'created'
), cutoffs AS (
  SELECT resource_type, max(CAST(json_extract_string(context, '$.done."' || resource_type || '"') AS TIMESTAMPTZ)) AS cutoff
  FROM done WHERE coalesce(json_array_length(context, '$.filters."' || resource_type || '"'), 0) = 0
  GROUP BY resource_type
), r AS (
  SELECT ref, resource_type, coalesce(NOT list_contains(names, param), true) AS is_full, cutoff,
         replace(json_extract_string(body, '$.' || field), ':60', ':59') AS c
  FROM server_records JOIN params USING (resource_type) LEFT JOIN fields USING (resource_type) LEFT JOIN cutoffs USING (resource_type)
  WHERE resource_type IN ('Patient', 'Encounter', 'AllergyIntolerance', 'Condition', 'Device', 'DiagnosticReport', 'DocumentReference',
    'EpisodeOfCare', 'Immunization', 'MedicationDispense', 'MedicationRequest', 'Observation', 'Procedure', 'ServiceRequest')
)
SELECT ref, resource_type, is_full FROM r
WHERE is_full OR cutoff IS NULL OR coalesce(CASE
      WHEN regexp_full_match(c, '\d{4}') THEN CAST(try_cast(c || '-01-01' AS DATE) + INTERVAL 1 YEAR AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN CAST(try_cast(c || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN CAST(try_cast(c AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      ELSE timezone('UTC', try_cast(CASE
      WHEN regexp_full_match(c, '\d{4}') THEN c || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN c || '-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN c || 'T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN c || '+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN c
    END AS TIMESTAMPTZ)) END > timezone('UTC', cutoff), false)
