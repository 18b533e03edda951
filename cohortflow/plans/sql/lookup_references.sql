-- Failed-fetch keys plus the shared test patient and a missing Binary, looked up exactly.
WITH k AS (
  SELECT reference AS ref FROM fetch_failures
  UNION SELECT 'Patient/pt-test-0001' UNION SELECT 'Binary/none'
)
SELECT k.ref, s.ref IS NOT NULL AS found, s.body,
  CASE WHEN s.resource_type = 'Binary' THEN from_base64(coalesce(json_extract_string(s.body, '$.data'), '')) END AS content
FROM k LEFT JOIN server_records s ON s.ref = k.ref
