-- Typed customer records from the raw landing JSON, keys matched in any letter case.
WITH lines AS (
  SELECT line FROM landing_lines
  WHERE path LIKE 'landing/customer/%' AND path LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')
), kv AS (
  SELECT map_from_entries(list_transform(map_entries(CAST(json(line) AS MAP(VARCHAR, VARCHAR))),
           lambda e: {'key': lower(e.key), 'value': e.value})) AS m
  FROM lines
)
SELECT m['customername'] AS customername, m['email'] AS email, m['phone'] AS phone,
       m['birthday'] AS birthday, m['serialnumber'] AS serialnumber,
       CAST(NULLIF(m['registrationdate'], '') AS BIGINT) AS registrationdate,
       CAST(NULLIF(m['lastupdatedate'], '') AS BIGINT) AS lastupdatedate,
       CAST(NULLIF(m['sharewithresearchasofdate'], '') AS BIGINT) AS sharewithresearchasofdate,
       CAST(NULLIF(m['sharewithpublicasofdate'], '') AS BIGINT) AS sharewithpublicasofdate
FROM kv
