-- The most likely catalog song for each distinct (song, artist, length) of plays that matched none.
WITH u AS (
  SELECT l.song, l.artist, l.length, count(*) AS plays FROM listen_log l
  WHERE l.page = 'NextSong'
    AND NOT EXISTS (SELECT 1 FROM song_catalog k WHERE k.title = l.song AND k.artist_name = l.artist
                    AND CAST(round(k.duration) AS DECIMAL(18,0)) = CAST(round(l.length) AS DECIMAL(18,0)))
  GROUP BY 1, 2, 3
),
lp AS (SELECT *, trim(regexp_replace(lower(song), '[ \t\r\n]+', ' ', 'g')) AS t,
              trim(regexp_replace(lower(artist), '[ \t\r\n]+', ' ', 'g')) AS a FROM u),
c AS (SELECT song_id, artist_id, duration, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')) AS t,
             trim(regexp_replace(lower(artist_name), '[ \t\r\n]+', ' ', 'g')) AS a FROM song_catalog)
SELECT song, artist, length, song_id AS songid, artist_id AS artistid, abs(duration - length) AS length_gap, plays
FROM lp JOIN c USING (t, a) WHERE t <> '' AND a <> ''
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY abs(duration - length), song_id, artist_id) = 1
