-- Session-position keyed table: per (session, item) the row written last in (log_file, line_no) order.
SELECT artist, CAST(itemInSession AS INTEGER) AS item_number_in_session, length AS length_of_the_song,
       CAST(sessionId AS INTEGER) AS session_id, song AS song_title
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
                                   ORDER BY log_file DESC, line_no DESC) AS rn
      FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1
