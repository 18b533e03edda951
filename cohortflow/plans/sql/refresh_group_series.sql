-- Members and former members of each Group against its own previous export, with what to fetch.
WITH src AS (
  SELECT ref, resource_type, body, json_extract_string(body, '$.id') AS id,
         replace(json_extract_string(body, '$.meta.lastUpdated'), ':60', ':59') AS u
  FROM server_records
), dated AS (
  SELECT *, try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ) AS ts,
    CASE WHEN resource_type = 'Patient' THEN id
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id
  FROM src
), held AS (
  SELECT DISTINCT id AS patient_id FROM src WHERE resource_type = 'Patient' AND id IS NOT NULL
), members AS (
  SELECT DISTINCT id AS group_id, regexp_extract(json_extract_string(m, '$.entity.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1) AS patient_id
  FROM (SELECT id, unnest(json_extract(body, '$.member[*]')) AS m FROM src WHERE resource_type = 'Group')
), manifests AS (
  SELECT export_seq, regexp_extract(json_extract_string(body, '$.request'), '/Group/([^/]+)/\$export$', 1) AS group_id, body
  FROM bulk_manifests WHERE list_contains(json_extract_string(body, '$.output[*].type'), 'Patient')
), previous AS (
  SELECT * FROM manifests m WHERE group_id <> ''
    AND export_seq = (SELECT max(export_seq) FROM manifests n WHERE n.group_id = m.group_id)
), files AS (
  SELECT DISTINCT group_id, unnest(json_extract_string(body, '$.output[*].url')) AS source_url FROM previous
), lines AS (
  SELECT group_id, json_extract_string(line, '$.id') AS patient_id, line
  FROM export_lines JOIN files USING (source_url)
  WHERE NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_extract_string(line, '$.resourceType') = 'Patient' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
), links AS (
  SELECT id AS patient_id, regexp_extract(json_extract_string(l, '$.other.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1) AS replaced_id
  FROM (SELECT id, unnest(json_extract(body, '$.link[*]')) AS l FROM src WHERE resource_type = 'Patient')
  WHERE json_extract_string(l, '$.type') = 'replaces'
), old_links AS (
  SELECT group_id, patient_id, regexp_extract(json_extract_string(l, '$.other.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1) AS replaced_id
  FROM (SELECT group_id, patient_id, unnest(json_extract(line, '$.link[*]')) AS l FROM lines)
  WHERE json_extract_string(l, '$.type') = 'replaces'
), people AS (
  SELECT group_id, patient_id FROM members WHERE patient_id IN (SELECT patient_id FROM held)
  UNION SELECT group_id, patient_id FROM lines
), states AS (
  SELECT group_id, patient_id, CASE
    WHEN (group_id, patient_id) IN (SELECT (group_id, patient_id) FROM members) AND patient_id IN (SELECT patient_id FROM held) THEN CASE
      WHEN (group_id, patient_id) NOT IN (SELECT (group_id, patient_id) FROM lines) THEN 'new'
      WHEN EXISTS (SELECT 1 FROM links l WHERE l.patient_id = p.patient_id AND l.replaced_id <> ''
        AND NOT EXISTS (SELECT 1 FROM old_links o WHERE o.group_id = p.group_id AND o.patient_id = p.patient_id AND o.replaced_id = l.replaced_id)) THEN 'merged'
      ELSE 'known' END
    WHEN patient_id IN (SELECT patient_id FROM held) THEN 'removed' ELSE 'gone' END AS state
  FROM people p
), done AS (
  SELECT export_seq, unnest(json_keys(context, '$.done')) AS resource_type, context FROM export_contexts
), cutoffs AS (
  SELECT DISTINCT group_id, resource_type, CAST(json_extract_string(context, '$.done.' || resource_type) AS TIMESTAMPTZ) AS done_at
  FROM done JOIN previous USING (export_seq)
)
SELECT s.group_id, s.patient_id, s.state, count(d.ref) FILTER (
    s.state IN ('new', 'merged') OR s.state = 'known' AND (d.resource_type = 'Patient' OR c.resource_type IS NULL OR d.ts > c.done_at)) AS n_records
FROM states s LEFT JOIN dated d ON d.patient_id = s.patient_id
LEFT JOIN cutoffs c ON c.group_id = s.group_id AND c.resource_type = d.resource_type
GROUP BY 1, 2, 3
