-- Lines and UTF-8 bytes (plus a newline each) per landed file, and totals per export.
SELECT export_seq, file_path, 1 AS n_files, count(*) AS n_rows, sum(octet_length(encode(line)) + 1) AS n_bytes
FROM export_lines GROUP BY export_seq, file_path
UNION ALL
SELECT export_seq, NULL, count(DISTINCT file_path), count(*), sum(octet_length(encode(line)) + 1)
FROM export_lines GROUP BY export_seq
