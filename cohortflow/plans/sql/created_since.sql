-- Records created after 2022-09-05T12:00:00Z by hi(creation field); types without a
-- searchable creation field pass whole as full.
WITH r AS (
  SELECT ref, resource_type,
    replace(CASE resource_type
      WHEN 'AllergyIntolerance' THEN json_extract_string(body, '$.recordedDate')
      WHEN 'Condition' THEN json_extract_string(body, '$.recordedDate')
      WHEN 'DiagnosticReport' THEN json_extract_string(body, '$.issued')
      WHEN 'Observation' THEN json_extract_string(body, '$.issued')
      WHEN 'DocumentReference' THEN json_extract_string(body, '$.date')
      WHEN 'MedicationRequest' THEN json_extract_string(body, '$.authoredOn')
      WHEN 'ServiceRequest' THEN json_extract_string(body, '$.authoredOn')
    END, ':60', ':59') AS c,
    resource_type NOT IN ('AllergyIntolerance','Condition','DiagnosticReport','Observation','DocumentReference',
      'MedicationRequest','ServiceRequest') AS is_full
  FROM server_records
)
SELECT ref, resource_type, is_full FROM r
WHERE is_full OR coalesce(CASE
      WHEN regexp_full_match(c, '\d{4}') THEN CAST(try_cast(c || '-01-01' AS DATE) + INTERVAL 1 YEAR AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN CAST(try_cast(c || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN CAST(try_cast(c AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 1 MICROSECOND
      ELSE timezone('UTC', try_cast(CASE
      WHEN regexp_full_match(c, '\d{4}') THEN c || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}') THEN c || '-01T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN c || 'T00:00:00+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN c || '+14:00'
      WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN c
    END AS TIMESTAMPTZ)) END > TIMESTAMP '2022-09-05 12:00:00', false)
