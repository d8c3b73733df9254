-- Plays, songs and listeners per day, artist and level, from the song-play fact and the catalog.
WITH plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM listen_log WHERE page = 'NextSong'
), songs AS (
  SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur, song_id, artist_id
  FROM song_catalog
), fact AS (
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.start_time,
       CAST(NULLIF(p.userId, '') AS INTEGER) AS userid,
       p.level,
       s.song_id AS songid,
       s.artist_id AS artistid,
       CAST(p.sessionId AS INTEGER) AS sessionid,
       p.location,
       p.userAgent AS user_agent
FROM plays p
LEFT JOIN songs s
  ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.dur
), dated AS (SELECT CAST(start_time AS DATE) AS play_date, * FROM fact),
totals AS (
  SELECT play_date, artistid, level, count(DISTINCT playid) AS plays, count(DISTINCT songid) AS songs, count(DISTINCT userid) AS listeners
  FROM dated GROUP BY ALL
), per_song AS (SELECT play_date, artistid, level, songid, count(DISTINCT playid) AS n FROM dated WHERE songid IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM per_song QUALIFY row_number() OVER (PARTITION BY play_date, artistid, level ORDER BY n DESC, songid) = 1)
SELECT t.play_date, t.artistid, t.level, (SELECT min(artist_name) FROM song_catalog c WHERE c.artist_id = t.artistid) AS artist_name,
       t.plays, t.songs, t.listeners, (SELECT min(title) FROM song_catalog c WHERE c.song_id = p.songid) AS top_song
FROM totals t LEFT JOIN top p ON t.play_date = p.play_date AND t.artistid IS NOT DISTINCT FROM p.artistid AND t.level IS NOT DISTINCT FROM p.level
