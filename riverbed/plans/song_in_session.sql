-- What was played at session 338, position 4, from the session-position keyed table.
SELECT artist, song AS song_title, length AS length_of_the_song
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
                                   ORDER BY log_file DESC, line_no DESC) AS rn
      FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1 AND sessionId = 338 AND itemInSession = 4
