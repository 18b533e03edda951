-- Export 7 once its unfinished types are fetched again: landed records of the other types, and
-- records of the landed patients that are new in it or updated since its cutoff.
WITH c AS (
  SELECT CAST(json_extract_string(context, '$.since') AS TIMESTAMPTZ) AS since,
    list_filter(json_extract_string(context, '$.sinceResources[*]'), lambda t: NOT list_contains(json_keys(context, '$.done'), t)) AS unfinished
  FROM export_contexts WHERE export_seq = 7
), rl AS (
  SELECT export_seq, json_extract_string(line, '$.resourceType') AS resource_type,
         json_extract_string(line, '$.id') AS id, line
  FROM export_lines
  WHERE NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
    AND export_seq = 7
), landed AS (
  SELECT DISTINCT resource_type, id FROM rl, c WHERE NOT list_contains(unfinished, resource_type)
), r AS (
  SELECT resource_type, json_extract_string(body, '$.id') AS id, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id,
    replace(json_extract_string(body, '$.meta.lastUpdated'), ':60', ':59') AS u
  FROM server_records
)
SELECT resource_type, id, 'landed' AS source FROM landed
UNION ALL
SELECT DISTINCT resource_type, id, 'fetched' FROM r, c
WHERE list_contains(unfinished, resource_type) AND patient_id IN (SELECT id FROM landed WHERE resource_type = 'Patient')
  AND (since IS NULL OR coalesce(try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ) > since, false)
       OR patient_id IN (SELECT patient_id FROM export_new_patients WHERE export_seq = 7 AND patient_id IS NOT NULL))
