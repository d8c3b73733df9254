-- One row per play (sessionId, itemInSession, ts): the values of its first-written row.
SELECT log_file, line_no, sessionId, itemInSession, ts, userId, artist, song, length
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file, line_no) AS rn
      FROM listen_log WHERE page = 'NextSong')
WHERE rn = 1
