-- Patients new, deleted or merged between the Patient lines of exports 5 and 7; merged
-- patients are also new.
WITH rl AS (
  SELECT export_seq, json_extract_string(line, '$.id') AS patient_id, line
  FROM export_lines
  WHERE export_seq IN (5, 7) AND NOT regexp_matches(file_path, '(^|/)(error|deleted)/') AND NOT ends_with(file_path, '.tmp')
    AND CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             THEN json_type(line, '$.resourceType') = 'VARCHAR' AND json_type(line, '$.id') = 'VARCHAR'
             ELSE false END
    AND json_extract_string(line, '$.resourceType') = 'Patient'
), links AS (
  SELECT export_seq, patient_id, unnest(json_extract(line, '$.link[*]')) AS l FROM rl
), repl AS (
  SELECT export_seq, patient_id,
    regexp_replace(substr(json_extract_string(l, '$.other.reference'), 9), '/_history/[^/]*$', '') AS replaced_id
  FROM links
  WHERE json_extract_string(l, '$.type') = 'replaces' AND starts_with(json_extract_string(l, '$.other.reference'), 'Patient/')
), prev AS (SELECT DISTINCT patient_id FROM rl WHERE export_seq = 5),
cur AS (SELECT DISTINCT patient_id FROM rl WHERE export_seq = 7),
merged AS (
  SELECT DISTINCT patient_id FROM repl
  WHERE export_seq = 7 AND replaced_id NOT IN (SELECT replaced_id FROM repl WHERE export_seq = 5)
    AND patient_id IN (SELECT patient_id FROM prev) AND patient_id IN (SELECT patient_id FROM cur)
)
SELECT patient_id, 'new' AS change FROM cur WHERE patient_id NOT IN (SELECT patient_id FROM prev)
UNION SELECT patient_id, 'deleted' FROM prev WHERE patient_id NOT IN (SELECT patient_id FROM cur)
UNION SELECT patient_id, 'merged' FROM merged
UNION SELECT patient_id, 'new' FROM merged
