-- Records whose earliest last-updated instant is strictly after 2022-09-05T12:00:00Z.
WITH t AS (
  SELECT ref, resource_type, replace(json_extract_string(body, '$.meta.lastUpdated'), ':60', ':59') AS u
  FROM server_records
), p AS (
  SELECT ref, resource_type, try_cast(CASE
      WHEN regexp_full_match(u, '\d{4}') THEN u || '-01-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}') THEN u || '-01T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}') THEN u || 'T00:00:00+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN u || '+14:00'
      WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})') THEN u
    END AS TIMESTAMPTZ) AS ts
  FROM t
)
SELECT ref, resource_type, timezone('UTC', ts) AS updated_at FROM p
WHERE ts > TIMESTAMPTZ '2022-09-05 12:00:00+00'
