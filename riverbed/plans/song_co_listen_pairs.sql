-- Pairs of different songs (song, artist) found together in at least three sessions.
WITH s AS (
  SELECT DISTINCT sessionId, song, artist FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT a.song AS song_a, a.artist AS artist_a, b.song AS song_b, b.artist AS artist_b, count(*) AS sessions
FROM s a JOIN s b ON a.sessionId = b.sessionId
 AND (a.song < b.song OR (a.song = b.song AND a.artist < b.artist))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
