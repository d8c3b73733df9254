-- Unmatched play rows per (song, artist, reason): no such title, other artist, or a differing length.
WITH keys AS (SELECT DISTINCT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur FROM song_catalog),
u AS (
  SELECT l.song, l.artist,
         CASE WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.title = l.song) THEN 'no_title'
              WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.title = l.song AND k.artist_name = l.artist) THEN 'other_artist'
              ELSE 'length' END AS reason
  FROM listen_log l
  WHERE l.page = 'NextSong'
    AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.title = l.song AND k.artist_name = l.artist
                    AND k.dur = CAST(round(l.length) AS DECIMAL(18,0)))
)
SELECT song, artist, reason, count(*) AS unmatched_rows FROM u GROUP BY song, artist, reason
