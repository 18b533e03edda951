-- Observations reached from report results through hasMember, with the fewest hops.
WITH RECURSIVE starts AS (
  SELECT DISTINCT regexp_replace(r, '/_history/[^/]*$', '') AS node
  FROM (SELECT unnest(json_extract_string(body, '$.result[*].reference')) AS r
        FROM server_records WHERE resource_type = 'DiagnosticReport')
  WHERE starts_with(r, 'Observation/')
), edges AS (
  SELECT DISTINCT ref AS src, regexp_replace(r, '/_history/[^/]*$', '') AS dst
  FROM (SELECT ref, unnest(json_extract_string(body, '$.hasMember[*].reference')) AS r
        FROM server_records WHERE resource_type = 'Observation')
  WHERE starts_with(r, 'Observation/')
), reach(node, depth) AS (
  SELECT node, 0 FROM starts
  UNION
  SELECT e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.node WHERE r.depth < 64
)
SELECT node AS obs_ref, node IN (SELECT ref FROM server_records) AS present, CAST(min(depth) AS INTEGER) AS depth
FROM reach GROUP BY node
