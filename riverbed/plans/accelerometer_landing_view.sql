-- Typed accelerometer readings from the raw landing JSON, keys matched in any letter case.
WITH lines AS (
  SELECT line FROM landing_lines
  WHERE path LIKE 'landing/accelerometer/%' AND path LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')
), kv AS (
  SELECT map_from_entries(list_transform(map_entries(CAST(json(line) AS MAP(VARCHAR, VARCHAR))),
           lambda e: {'key': lower(e.key), 'value': e.value})) AS m
  FROM lines
)
SELECT m['user'] AS "user", CAST(NULLIF(m['timestamp'], '') AS BIGINT) AS "timestamp",
       CAST(NULLIF(m['x'], '') AS DOUBLE) AS x, CAST(NULLIF(m['y'], '') AS DOUBLE) AS y,
       CAST(NULLIF(m['z'], '') AS DOUBLE) AS z
FROM kv
