-- Songs with at least 2% of all play rows, with their exact play-row counts.
WITH p AS (SELECT song, artist FROM listen_log WHERE page = 'NextSong')
SELECT song, artist, CAST(count(*) AS DOUBLE) AS est_plays FROM p GROUP BY song, artist
HAVING count(*) >= 0.02 * (SELECT count(*) FROM p)
