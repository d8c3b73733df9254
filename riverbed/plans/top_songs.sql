-- The ten most played songs: distinct plays (values of each play's last-written row) and listeners.
WITH plays AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                              ORDER BY log_file DESC, line_no DESC) AS rn
                 FROM listen_log WHERE page = 'NextSong') WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song, artist) AS INTEGER) AS rank, song, artist, plays, listeners
FROM (SELECT song, artist, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
      FROM plays GROUP BY song, artist)
ORDER BY rank LIMIT 10
