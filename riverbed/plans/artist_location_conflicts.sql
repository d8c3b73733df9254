-- Artists whose catalog rows disagree on location text ('' counts as a value, null does not).
SELECT artist_id, count(DISTINCT artist_location) AS locations, count(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY artist_id HAVING count(DISTINCT artist_location) >= 2
