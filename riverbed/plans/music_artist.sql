-- User-session keyed table: per (session, user, item) the row written last in (log_file, line_no) order.
SELECT artist, firstName AS first_name_of_user, CAST(itemInSession AS INTEGER) AS item_number_in_session,
       lastName AS last_name_of_user, CAST(sessionId AS INTEGER) AS session_id, song AS song_title,
       CAST(NULLIF(userId, '') AS INTEGER) AS user_id
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, NULLIF(userId, ''), itemInSession
                                   ORDER BY log_file DESC, line_no DESC) AS rn
      FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1
