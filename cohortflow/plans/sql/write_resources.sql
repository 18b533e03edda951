-- Lines and UTF-8 bytes (plus a newline each) written per resource type.
SELECT resource_type, count(*) AS n_rows, sum(octet_length(encode(body)) + 1) AS n_bytes
FROM server_records GROUP BY resource_type
