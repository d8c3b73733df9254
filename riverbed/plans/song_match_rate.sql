-- Per UTC day: play rows, rows some catalog song matches (title, artist, whole-second length), and the share.
WITH keys AS (SELECT DISTINCT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur FROM song_catalog),
p AS (
  SELECT l.ts, EXISTS (SELECT 1 FROM keys k WHERE k.title = l.song AND k.artist_name = l.artist
                       AND k.dur = CAST(round(l.length) AS DECIMAL(18,0))) AS m
  FROM listen_log l WHERE l.page = 'NextSong'
)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays, count(*) FILTER (WHERE m) AS matched,
       count(*) FILTER (WHERE m) / count(*) AS match_rate
FROM p GROUP BY 1
