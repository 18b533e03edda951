-- Declared (type, search parameter) pairs of the server rest entry, with the automatic mode.
WITH res AS (
  SELECT unnest(json_extract(r.value, '$.resource[*]')) AS x
  FROM server_capabilities, json_each(statement, '$.rest') r
  WHERE json_extract_string(r.value, '$.mode') = 'server'
), p AS (
  SELECT DISTINCT json_extract_string(x, '$.type') AS resource_type,
    unnest(CASE WHEN len(coalesce(json_extract_string(x, '$.searchParam[*].name'), [])) = 0 THEN [NULL]
                ELSE json_extract_string(x, '$.searchParam[*].name') END) AS search_param
  FROM res
)
SELECT resource_type, search_param,
  CASE WHEN EXISTS (SELECT 1 FROM p WHERE resource_type = 'Patient' AND search_param = '_lastUpdated')
       THEN 'updated' ELSE 'created' END AS since_mode_auto
FROM p
