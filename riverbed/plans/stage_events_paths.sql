-- Staged listening-log events: column k takes the value at the k-th mapped JSON path (key case counts).
WITH lines AS (
  SELECT path, line_no, line FROM landing_lines
  WHERE path LIKE 'landing/log_json/%' AND path LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')
), cells AS (
  SELECT l.path, l.line_no, p.column_name,
         json_extract_string(l.line, '$."' || regexp_extract(p.json_path, '^\$\[''(.*)''\]$', 1) || '"') AS v
  FROM lines l CROSS JOIN (SELECT DISTINCT column_name, json_path FROM json_path_map
                           WHERE target_table = 'staging_events') p
), m AS (
  SELECT path, line_no, map_from_entries(list({'key': column_name, 'value': v})) AS m
  FROM cells GROUP BY path, line_no
)
SELECT m['artist'] AS artist, m['auth'] AS auth, m['firstname'] AS firstname, m['gender'] AS gender,
       CAST(NULLIF(m['iteminsession'], '') AS INTEGER) AS iteminsession, m['lastname'] AS lastname,
       CAST(round(CAST(NULLIF(m['length'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS length,
       m['level'] AS level, m['location'] AS location, m['method'] AS method, m['page'] AS page,
       CAST(round(CAST(NULLIF(m['registration'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS registration,
       CAST(NULLIF(m['sessionid'], '') AS INTEGER) AS sessionid, m['song'] AS song,
       CAST(NULLIF(m['status'], '') AS INTEGER) AS status, CAST(NULLIF(m['ts'], '') AS BIGINT) AS ts,
       m['useragent'] AS useragent, CAST(NULLIF(m['userid'], '') AS INTEGER) AS userid
FROM m
