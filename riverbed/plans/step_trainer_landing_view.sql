-- Typed step-trainer readings from the raw landing JSON, keys matched in any letter case.
WITH lines AS (
  SELECT line FROM landing_lines
  WHERE path LIKE 'landing/step_trainer/%' AND path LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')
), kv AS (
  SELECT map_from_entries(list_transform(map_entries(CAST(json(line) AS MAP(VARCHAR, VARCHAR))),
           lambda e: {'key': lower(e.key), 'value': e.value})) AS m
  FROM lines
)
SELECT CAST(NULLIF(m['sensorreadingtime'], '') AS BIGINT) AS sensorReadingTime,
       m['serialnumber'] AS serialNumber, CAST(NULLIF(m['reading'], '') AS DOUBLE) AS reading
FROM kv
