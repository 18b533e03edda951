-- Watermark per patient-linked type of export 6's exported rows: least(started_at, latest
-- lo(lastUpdated) or lo(creation field) not after now); '*' is the minimum.
WITH rl AS (
  SELECT json_extract_string(line, '$.resourceType') AS resource_type, line,
         regexp_extract(file_path, '[^/]+$') AS fname
  FROM export_lines
  WHERE export_seq = 6
    AND NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
), t AS (
  SELECT resource_type,
    replace(json_extract_string(line, '$.meta.lastUpdated'), ':60', ':59') AS u,
    replace(CASE resource_type
      WHEN 'AllergyIntolerance' THEN json_extract_string(line, '$.recordedDate')
      WHEN 'Condition' THEN json_extract_string(line, '$.recordedDate')
      WHEN 'DiagnosticReport' THEN json_extract_string(line, '$.issued')
      WHEN 'Observation' THEN json_extract_string(line, '$.issued')
      WHEN 'DocumentReference' THEN json_extract_string(line, '$.date')
      WHEN 'MedicationRequest' THEN json_extract_string(line, '$.authoredOn')
      WHEN 'ServiceRequest' THEN json_extract_string(line, '$.authoredOn')
      WHEN 'Immunization' THEN json_extract_string(line, '$.recorded')
    END, ':60', ':59') AS c
  FROM rl WHERE split_part(fname, '.', 2) NOT IN ('referenced', 'results', 'members', 'searched')
), p AS (
  SELECT resource_type,
    try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ) AS ul,
    try_cast(CASE
      WHEN regexp_full_match(c, '\d{4}') THEN c || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN c || '-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN c || 'T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN c || '+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN c
    END AS TIMESTAMPTZ) AS cl
  FROM t
), cand AS (
  SELECT resource_type, CASE WHEN ul <= TIMESTAMPTZ '2024-02-12 09:10:00+00' THEN ul END AS x FROM p
  UNION ALL
  SELECT resource_type, CASE WHEN cl <= TIMESTAMPTZ '2024-02-12 09:10:00+00' THEN cl END FROM p
), types AS (
  SELECT unnest(['Patient','Encounter','AllergyIntolerance','Condition','Device','DiagnosticReport',
    'DocumentReference','EpisodeOfCare','Immunization','MedicationDispense','MedicationRequest','Observation',
    'Procedure','ServiceRequest']) AS resource_type
), per_type AS (
  SELECT types.resource_type,
    least(TIMESTAMPTZ '2024-02-12 00:00:00+00', coalesce(max(cand.x), TIMESTAMPTZ '2024-02-12 00:00:00+00')) AS w
  FROM types LEFT JOIN cand USING (resource_type)
  GROUP BY types.resource_type
)
SELECT resource_type, timezone('UTC', w) AS watermark FROM per_type
UNION ALL
SELECT '*', timezone('UTC', min(w)) FROM per_type
