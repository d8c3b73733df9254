-- Landing files per folder and UTC arrival day: files, lines, blank lines and cut-off files.
SELECT regexp_extract(path, '^landing/([^/]+)/', 1) AS folder,
       CAST(timezone('UTC', landed_at) AS DATE) AS arrival_day,
       count(DISTINCT path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\s*$')) AS blank_lines,
       count(DISTINCT path) FILTER (WHERE path LIKE '%.json.partial') AS partial_files
FROM landing_lines
GROUP BY 1, 2
