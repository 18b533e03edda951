-- Every patient's linked records in collection Bundles of at most 1,000, in order of their keys.
WITH r AS (
  SELECT ref, body, CASE WHEN resource_type = 'Patient' THEN json_extract_string(body, '$.id')
       WHEN resource_type IN ('AllergyIntolerance', 'Device', 'EpisodeOfCare', 'Immunization')
         THEN nullif(regexp_extract(json_extract_string(body, '$.patient.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '')
       ELSE nullif(regexp_extract(json_extract_string(body, '$.subject.reference'), '^Patient/([^/]+)(/_history/[^/]*)?$', 1), '') END AS patient_id
  FROM server_records
), n AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ref, body) AS place
  FROM r WHERE patient_id IS NOT NULL
)
SELECT patient_id, CAST((place - 1) // 1000 + 1 AS INTEGER) AS part, count(*) AS n_entries,
  '{"resourceType":"Bundle","type":"collection","timestamp":"2024-07-01T00:00:00Z","entry":['
    || string_agg('{"resource":' || body || '}', ',' ORDER BY place) || ']}' AS bundle
FROM n GROUP BY ALL
