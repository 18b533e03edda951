-- Distinct relative references (history removed) naming no held record, with sources and
-- the temporary-failure flag of their fetch.
WITH r AS (
  SELECT ref AS source_ref,
    unnest(regexp_extract_all(body, '"reference"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)) AS reference
  FROM server_records
), k AS (
  SELECT source_ref, regexp_replace(reference, '/_history/[^/]*$', '') AS target_ref FROM r
  WHERE NOT starts_with(reference, '#') AND NOT contains(reference, '://')
), f AS (
  SELECT reference, bool_or(retryable) AS retryable FROM fetch_failures GROUP BY reference
)
SELECT k.target_ref, count(DISTINCT k.source_ref) AS n_sources, any_value(f.retryable) AS retryable
FROM k LEFT JOIN f ON f.reference = k.target_ref
WHERE k.target_ref NOT IN (SELECT ref FROM server_records)
GROUP BY k.target_ref
