-- Every partOf ancestor of every Location and Organization, with the fewest hops.
WITH RECURSIVE edges AS (
  SELECT ref AS src, regexp_replace(json_extract_string(body, '$.partOf.reference'), '/_history/[^/]*$', '') AS dst
  FROM server_records
  WHERE resource_type IN ('Location', 'Organization')
    AND starts_with(json_extract_string(body, '$.partOf.reference'), resource_type || '/')
), walk(node, ancestor, depth) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.node, e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.ancestor WHERE w.depth < 64
)
SELECT node AS ref, ancestor AS ancestor_ref, CAST(min(depth) AS INTEGER) AS depth,
  ancestor IN (SELECT ref FROM server_records) AS found
FROM walk GROUP BY node, ancestor
