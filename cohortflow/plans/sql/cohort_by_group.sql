-- Held Patients named by each Group's members, and group '*' holding every Patient.
WITH pts AS (
  SELECT DISTINCT json_extract_string(body, '$.id') AS patient_id FROM server_records WHERE resource_type = 'Patient'
), m AS (
  SELECT json_extract_string(body, '$.id') AS group_id,
         unnest(json_extract_string(body, '$.member[*].entity.reference')) AS r
  FROM server_records WHERE resource_type = 'Group'
)
SELECT DISTINCT group_id, regexp_extract(r, '^Patient/([^/]+)(/_history/[^/]*)?$', 1) AS patient_id
FROM m
WHERE regexp_matches(r, '^Patient/([^/]+)(/_history/[^/]*)?$')
  AND regexp_extract(r, '^Patient/([^/]+)(/_history/[^/]*)?$', 1) IN (SELECT patient_id FROM pts)
UNION
SELECT '*', patient_id FROM pts
