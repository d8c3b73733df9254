-- Staged listening-log events: each column takes the JSON key equal to its name in any letter case.
WITH lines AS (
  SELECT line FROM landing_lines
  WHERE path LIKE 'landing/log_json/%' AND path LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')
), kv AS (
  SELECT map_from_entries(list_transform(map_entries(CAST(json(line) AS MAP(VARCHAR, VARCHAR))),
           lambda e: {'key': lower(e.key), 'value': e.value})) AS m
  FROM lines
)
SELECT m['artist'] AS artist, m['auth'] AS auth, m['firstname'] AS firstname, m['gender'] AS gender,
       CAST(NULLIF(m['iteminsession'], '') AS INTEGER) AS iteminsession, m['lastname'] AS lastname,
       CAST(round(CAST(NULLIF(m['length'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS length,
       m['level'] AS level, m['location'] AS location, m['method'] AS method, m['page'] AS page,
       CAST(round(CAST(NULLIF(m['registration'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS registration,
       CAST(NULLIF(m['sessionid'], '') AS INTEGER) AS sessionid, m['song'] AS song,
       CAST(NULLIF(m['status'], '') AS INTEGER) AS status, CAST(NULLIF(m['ts'], '') AS BIGINT) AS ts,
       m['useragent'] AS useragent, CAST(NULLIF(m['userid'], '') AS INTEGER) AS userid
FROM kv
