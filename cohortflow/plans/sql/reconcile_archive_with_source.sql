-- Patient-linked records that only the source has (missing), only the archive has (gone), or that
-- both have in different versions (outdated).
WITH rl AS MATERIALIZED (
  SELECT export_seq, json_extract_string(line, '$.resourceType') AS resource_type,
         json_extract_string(line, '$.id') AS id, line
  FROM export_lines
  WHERE NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_type, id ORDER BY try_cast(CASE
      WHEN regexp_full_match(replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59'), '\d{4}') THEN replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59') || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59'), '\d{4}-\d{2}') THEN replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59') || '-01T00:00:00+14:00'
      WHEN regexp_full_match(replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59'), '\d{4}-\d{2}-\d{2}') THEN replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59') || 'T00:00:00+14:00'
      WHEN regexp_full_match(replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59') || '+14:00'
      WHEN regexp_full_match(replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59')
    END AS TIMESTAMPTZ) DESC NULLS LAST, export_seq DESC, line DESC) AS rn
    FROM rl WHERE resource_type IN ('Patient', 'Encounter', 'AllergyIntolerance', 'Condition', 'Device', 'DiagnosticReport', 'DocumentReference',
    'EpisodeOfCare', 'Immunization', 'MedicationDispense', 'MedicationRequest', 'Observation', 'Procedure', 'ServiceRequest')) WHERE rn = 1
), del AS (
  SELECT export_seq, json_extract_string(e, '$.request.url') AS url
  FROM (SELECT export_seq, unnest(json_extract(line, '$.entry[*]')) AS e
        FROM export_lines
        WHERE regexp_matches(file_path, '(^|/)deleted/') AND json_valid(line)
          AND json_extract_string(line, '$.resourceType') = 'Bundle')
  WHERE json_extract_string(e, '$.request.method') = 'DELETE'
), a AS (
  SELECT resource_type, id, export_seq, json_extract_string(line, '$.meta.versionId') AS v FROM newest n
  WHERE NOT EXISTS (SELECT 1 FROM del WHERE del.url = n.resource_type || '/' || n.id AND del.export_seq > n.export_seq)
), s AS (
  SELECT resource_type, json_extract_string(body, '$.id') AS id, json_extract_string(body, '$.meta.versionId') AS v, true AS held
  FROM server_records WHERE resource_type IN ('Patient', 'Encounter', 'AllergyIntolerance', 'Condition', 'Device', 'DiagnosticReport', 'DocumentReference',
    'EpisodeOfCare', 'Immunization', 'MedicationDispense', 'MedicationRequest', 'Observation', 'Procedure', 'ServiceRequest')
)
SELECT resource_type, id, export_seq,
  CASE WHEN export_seq IS NULL THEN 'missing' WHEN held IS NULL THEN 'gone' ELSE 'outdated' END AS state
FROM a FULL JOIN s USING (resource_type, id)
WHERE export_seq IS NULL OR held IS NULL OR a.v IS DISTINCT FROM s.v
