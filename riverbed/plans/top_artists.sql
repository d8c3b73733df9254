-- The ten most played artists: distinct plays, distinct song texts and listeners.
WITH plays AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                              ORDER BY log_file DESC, line_no DESC) AS rn
                 FROM listen_log WHERE page = 'NextSong') WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays, songs, listeners
FROM (SELECT artist, count(*) AS plays, count(DISTINCT song) AS songs,
             count(DISTINCT NULLIF(userId, '')) AS listeners
      FROM plays WHERE artist IS NOT NULL GROUP BY artist)
ORDER BY rank LIMIT 10
