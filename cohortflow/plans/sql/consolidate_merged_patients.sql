-- Every record with a patient link, with the surviving patient of all merges its patient is part of.
WITH RECURSIVE src AS (
  SELECT *, json_extract_string(body, '$.id') AS id FROM server_records
), archived AS (
  SELECT json_extract_string(line, '$.id') AS id, line
  FROM export_lines
  WHERE NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_extract_string(line, '$.resourceType') = 'Patient' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
), held AS (
  SELECT DISTINCT id FROM src WHERE resource_type = 'Patient' AND id IS NOT NULL
), texts AS (
  SELECT id, body AS j FROM src WHERE resource_type = 'Patient'
  UNION ALL SELECT id, line FROM archived WHERE id NOT IN (SELECT id FROM held)
), links AS (
  SELECT DISTINCT id AS a, regexp_extract(json_extract_string(l, '$.other.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1) AS b
  FROM (SELECT id, unnest(json_extract(j, '$.link[*]')) AS l FROM texts)
  WHERE json_extract_string(l, '$.type') = 'replaces'
), pairs AS (
  SELECT a, b FROM links WHERE b <> '' UNION SELECT b, a FROM links WHERE b <> ''
), reach(a, b) AS (
  SELECT a, a FROM pairs UNION SELECT r.a, x.b FROM reach r JOIN pairs x ON r.b = x.a
), survivor AS (
  SELECT a, first(b ORDER BY b NOT IN (SELECT id FROM held), b IN (SELECT b FROM links WHERE a <> b), b) AS survivor_id
  FROM reach GROUP BY a
), linked AS (
  SELECT ref, CASE WHEN resource_type = 'Patient' THEN id
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id
  FROM src
)
SELECT ref, patient_id, coalesce(survivor_id, patient_id) AS survivor_id
FROM linked LEFT JOIN survivor ON a = patient_id WHERE patient_id IS NOT NULL
