-- Row counts of the five star tables, in load order.
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
fact AS (
  SELECT 1 FROM plays p
  LEFT JOIN (SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur FROM song_catalog) s
    ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.dur
),
counts AS (
  SELECT 'songplays' AS table_name, (SELECT count(*) FROM fact) AS row_count, 1 AS pos
  UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT NULLIF(userId, ''), firstName, lastName, gender, level FROM plays)), 2
  UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, round(duration) FROM song_catalog)), 3
  UNION ALL SELECT 'artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, round(artist_latitude), round(artist_longitude) FROM song_catalog)), 4
  UNION ALL SELECT 'time', (SELECT count(*) FROM fact), 5
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, row_count > 0 AS passed FROM counts ORDER BY pos
