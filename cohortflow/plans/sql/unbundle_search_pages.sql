-- One row per entry with a resource object of every Bundle search page.
WITH e AS (
  SELECT page_url, unnest(json_extract(body, '$.entry[*]')) AS e,
         generate_subscripts(json_extract(body, '$.entry[*]'), 1) - 1 AS pos
  FROM search_pages WHERE json_extract_string(body, '$.resourceType') = 'Bundle'
)
SELECT page_url, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.resource.resourceType') AS resource_type,
  json_extract_string(e, '$.resource.id') AS id
FROM e WHERE json_type(e, '$.resource') = 'OBJECT'
