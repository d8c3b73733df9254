-- Song-play fact: every NextSong row of the listening log, left-joined to catalog songs with the same
-- title, artist name and whole-second length (both rounded half away from zero).
WITH plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM listen_log WHERE page = 'NextSong'
), songs AS (
  SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur, song_id, artist_id
  FROM song_catalog
)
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
