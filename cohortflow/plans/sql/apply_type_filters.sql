-- Standing filters: lab/vital or amended Observations, problem-list Conditions without a
-- clinical status, active orders.
SELECT ref, resource_type FROM server_records
WHERE CASE resource_type
  WHEN 'Observation' THEN
       coalesce(list_has_any(json_extract_string(body, '$.category[*].coding[*].code'), ['laboratory','vital-signs']), false)
    OR coalesce(json_extract_string(body, '$.status') = 'amended', false)
  WHEN 'Condition' THEN
       coalesce(list_contains(json_extract_string(body, '$.category[*].coding[*].code'), 'problem-list-item'), false)
       AND json_extract(body, '$.clinicalStatus') IS NULL
  WHEN 'MedicationRequest' THEN
       coalesce(json_extract_string(body, '$.status') = 'active' AND json_extract_string(body, '$.intent') = 'order', false)
  ELSE true END
