-- lo(lastUpdated), lo(creation field) and hi(creation field) of every record, in UTC.
WITH r AS (
  SELECT ref,
    replace(json_extract_string(body, '$.meta.lastUpdated'), ':60', ':59') AS u,
    replace(CASE resource_type
      WHEN 'AllergyIntolerance' THEN json_extract_string(body, '$.recordedDate')
      WHEN 'Condition' THEN json_extract_string(body, '$.recordedDate')
      WHEN 'DiagnosticReport' THEN json_extract_string(body, '$.issued')
      WHEN 'Observation' THEN json_extract_string(body, '$.issued')
      WHEN 'DocumentReference' THEN json_extract_string(body, '$.date')
      WHEN 'MedicationRequest' THEN json_extract_string(body, '$.authoredOn')
      WHEN 'ServiceRequest' THEN json_extract_string(body, '$.authoredOn')
      WHEN 'Immunization' THEN json_extract_string(body, '$.recorded')
    END, ':60', ':59') AS c
  FROM server_records
)
SELECT ref, timezone('UTC', try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ)) AS updated_lo, timezone('UTC', try_cast(CASE
      WHEN regexp_full_match(c, '\d{4}') THEN c || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN c || '-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN c || 'T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN c || '+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN c
    END AS TIMESTAMPTZ)) AS created_lo, CASE
      WHEN regexp_full_match(c, '\d{4}') THEN CAST(try_cast(c || '-01-01' AS DATE) + INTERVAL 1 YEAR AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN CAST(try_cast(c || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN CAST(try_cast(c AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      ELSE timezone('UTC', try_cast(CASE
      WHEN regexp_full_match(c, '\d{4}') THEN c || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN c || '-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN c || 'T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN c || '+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN c
    END AS TIMESTAMPTZ)) END AS created_hi
FROM r
