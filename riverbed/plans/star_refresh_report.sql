-- Quality report of the warehouse refreshed from raw landing JSON (events by mapped paths, songs by
-- keys in any case): row counts of songplays, users, songs, artists and time, in load order. Rows the
-- tables cannot store (a null user id; for the fact also a null session or time) are quarantined.
WITH ev_cells AS (
  SELECT l.path, l.line_no, p.column_name,
         json_extract_string(l.line, '$."' || regexp_extract(p.json_path, '^\$\[''(.*)''\]$', 1) || '"') AS v
  FROM (SELECT path, line_no, line FROM landing_lines
        WHERE path LIKE 'landing/log_json/%' AND path LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')) l
  CROSS JOIN (SELECT DISTINCT column_name, json_path FROM json_path_map WHERE target_table = 'staging_events') p
), ev AS (
  SELECT map_from_entries(list({'key': column_name, 'value': v})) AS m FROM ev_cells GROUP BY path, line_no
), events AS (
  SELECT m['artist'] AS artist, m['firstname'] AS firstname, m['lastname'] AS lastname, m['gender'] AS gender,
         m['level'] AS level, m['page'] AS page, m['song'] AS song,
         CAST(round(CAST(NULLIF(m['length'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS length,
         CAST(NULLIF(m['userid'], '') AS INTEGER) AS userid,
         CAST(NULLIF(m['sessionid'], '') AS INTEGER) AS sessionid, CAST(NULLIF(m['ts'], '') AS BIGINT) AS ts
  FROM ev
), sg AS (
  SELECT map_from_entries(list_transform(map_entries(CAST(json(line) AS MAP(VARCHAR, VARCHAR))),
           lambda e: {'key': lower(e.key), 'value': e.value})) AS m
  FROM landing_lines
  WHERE path LIKE 'landing/song_json/%' AND path LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')
), songs AS (
  SELECT m['artist_id'] AS artist_id, m['artist_name'] AS artist_name, m['artist_location'] AS artist_location,
         CAST(round(CAST(NULLIF(m['artist_latitude'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS lat,
         CAST(round(CAST(NULLIF(m['artist_longitude'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS lon,
         m['song_id'] AS song_id, m['title'] AS title,
         CAST(round(CAST(NULLIF(m['duration'], '') AS DOUBLE)) AS DECIMAL(18,0)) AS duration,
         CAST(NULLIF(m['year'], '') AS INTEGER) AS year
  FROM sg
), plays AS (
  SELECT * FROM events WHERE page = 'NextSong'
), fact AS (
  SELECT p.userid IS NOT NULL AND p.sessionid IS NOT NULL AND p.ts IS NOT NULL AS ok FROM plays p LEFT JOIN songs s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
), users AS (
  SELECT DISTINCT userid, firstname, lastname, gender, level FROM plays
), counts AS (
  SELECT 'songplays' AS table_name, count(*) FILTER (ok) AS row_count, count(*) FILTER (NOT ok) AS rejected_rows, 1 AS pos FROM fact
  UNION ALL SELECT 'users', count(userid), count(*) - count(userid), 2 FROM users
  UNION ALL SELECT 'songs', count(*), 0, 3 FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs)
  UNION ALL SELECT 'artists', count(*), 0, 4 FROM (SELECT DISTINCT artist_id, artist_name, artist_location, lat, lon FROM songs)
  UNION ALL SELECT 'time', count(*) FILTER (ok), 0, 5 FROM fact
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(rejected_rows AS BIGINT) AS rejected_rows, row_count > 0 AS passed
FROM counts ORDER BY pos
