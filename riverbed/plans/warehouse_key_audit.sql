-- Declared keys held by several rows of a warehouse table, with the columns in which those rows differ.
WITH plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time, CAST(NULLIF(userId, '') AS INTEGER) AS userid_int
  FROM listen_log WHERE page = 'NextSong'
), fact AS (
  SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid, p.start_time, userid_int AS userid, p.level,
         s.song_id AS songid, s.artist_id AS artistid, p.sessionId AS sessionid, p.location, p.userAgent AS user_agent
  FROM plays p LEFT JOIN song_catalog s
    ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(s.duration) AS DECIMAL(18,0))
), users AS (
  SELECT DISTINCT userid_int AS userid, firstName AS first_name, lastName AS last_name, gender, level FROM plays
), songs AS (
  SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog
), cells AS (
  -- Every row as key, whole-row text and one text per column, nulls told apart from texts.
  SELECT 'songplays' AS table_name, playid AS key_value, ['start_time', 'userid', 'level', 'songid', 'artistid', 'sessionid', 'location', 'user_agent'] AS names,
         [to_json(start_time), to_json(userid), to_json(level), to_json(songid), to_json(artistid), to_json(sessionid), to_json(location), to_json(user_agent)] AS cell
  FROM fact
  UNION ALL
  SELECT 'users', CAST(userid AS VARCHAR), ['first_name', 'last_name', 'gender', 'level'], [to_json(first_name), to_json(last_name), to_json(gender), to_json(level)] FROM users
  UNION ALL
  SELECT 'songs', songid, ['title', 'artistid', 'year', 'duration'], [to_json(title), to_json(artistid), to_json(year), to_json(duration)] FROM songs
  UNION ALL
  -- All other columns of the time table follow from the start time.
  SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), [], [] FROM fact
), counted AS (
  SELECT table_name, key_value, any_value(names) AS names, count(*) AS row_count, count(DISTINCT cell) AS distinct_rows, list(cell) AS cells
  FROM cells WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT table_name, key_value, row_count, distinct_rows,
       array_to_string([names[i] for i in range(1, len(names) + 1) if len(list_distinct([coalesce(CAST(c[i] AS VARCHAR), 'null') for c in cells])) > 1], ',')
         AS differing_columns
FROM counted
