-- Medication-hydration outcomes per status: the first mention of a key (lowest source ref)
-- carries its resolution, later mentions are already_done.
WITH i AS (
  SELECT ref AS source_ref,
    regexp_replace(json_extract_string(body, '$.medicationReference.reference'), '/_history/[^/]*$', '') AS target_ref
  FROM server_records WHERE resource_type IN ('MedicationRequest', 'MedicationDispense')
), r AS (
  SELECT source_ref, target_ref, row_number() OVER (PARTITION BY target_ref ORDER BY source_ref) AS rn
  FROM i WHERE starts_with(target_ref, 'Medication/')
), f AS (
  SELECT reference, bool_or(retryable) AS retryable FROM fetch_failures GROUP BY reference
), s AS (
  SELECT r.source_ref,
    CASE WHEN r.rn > 1 THEN 'already_done'
         WHEN r.target_ref IN (SELECT ref FROM server_records) THEN 'newly_done'
         WHEN coalesce(f.retryable, false) THEN 'retry_error' ELSE 'fatal_error' END AS status
  FROM r LEFT JOIN f ON f.reference = r.target_ref
)
SELECT status, count(*) AS items, count(DISTINCT source_ref) AS source_rows FROM s GROUP BY status
