-- Observations named in DiagnosticReport.result, with presence and the number of reports.
WITH k AS (
  SELECT ref AS source_ref, unnest(json_extract_string(body, '$.result[*].reference')) AS r
  FROM server_records WHERE resource_type = 'DiagnosticReport'
)
SELECT regexp_replace(r, '/_history/[^/]*$', '') AS target_ref,
  regexp_replace(r, '/_history/[^/]*$', '') IN (SELECT ref FROM server_records) AS found,
  count(DISTINCT source_ref) AS n_reports
FROM k WHERE starts_with(r, 'Observation/') GROUP BY 1
