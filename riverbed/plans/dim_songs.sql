-- Songs dimension: distinct catalog song rows, duration rounded to whole seconds.
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year,
       CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_catalog
