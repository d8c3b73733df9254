-- Lines of landing JSON files that are neither blank nor exactly one JSON object.
SELECT path, line_no, CAST(length(line) AS INTEGER) AS line_length
FROM landing_lines
WHERE (path LIKE '%.json' OR path LIKE '%.json.partial')
  AND NOT regexp_matches(line, '^\s*$')
  AND NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
