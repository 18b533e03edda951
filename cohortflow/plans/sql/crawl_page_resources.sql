-- Distinct resources on the Bundle pages each search walk visits, with the number of walks.
WITH RECURSIVE p AS (
  SELECT page_url, json_extract_string(body, '$.resourceType') = 'Bundle' AS is_bundle,
    (SELECT json_extract_string(l, '$.url') FROM (SELECT unnest(json_extract(body, '$.link[*]')) AS l)
     WHERE json_extract_string(l, '$.relation') = 'next' AND json_extract_string(l, '$.url') IS NOT NULL LIMIT 1) AS next_url
  FROM search_pages
), walk(start_url, step, page_url, status, next_url, seen) AS (
  SELECT s.page_url, 0, s.page_url,
    CASE WHEN p.page_url IS NULL THEN 'missing' WHEN p.is_bundle THEN 'ok' ELSE 'not_bundle' END,
    p.next_url, [s.page_url]
  FROM search_pages s LEFT JOIN p ON p.page_url = s.page_url
  WHERE NOT contains(s.page_url, '&page=')
  UNION ALL
  SELECT w.start_url, w.step + 1, w.next_url,
    CASE WHEN p.page_url IS NULL THEN 'missing' WHEN p.is_bundle THEN 'ok' ELSE 'not_bundle' END,
    p.next_url, list_append(w.seen, w.next_url)
  FROM walk w LEFT JOIN p ON p.page_url = w.next_url
  WHERE w.status = 'ok' AND w.next_url IS NOT NULL AND NOT list_contains(w.seen, w.next_url)
), e AS (
  SELECT w.start_url, unnest(json_extract(s.body, '$.entry[*]')) AS e
  FROM walk w JOIN search_pages s ON s.page_url = w.page_url WHERE w.status = 'ok'
)
SELECT json_extract_string(e, '$.resource.resourceType') AS resource_type,
  json_extract_string(e, '$.resource.id') AS id, count(DISTINCT start_url) AS n_chains
FROM e WHERE json_type(e, '$.resource') = 'OBJECT'
GROUP BY 1, 2
