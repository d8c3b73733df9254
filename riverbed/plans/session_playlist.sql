-- User 10's songs of session 182 in play order, one row per stored key.
SELECT artist, song AS song_title, firstName AS first_name_of_user, lastName AS last_name_of_user
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, NULLIF(userId, ''), itemInSession
                                   ORDER BY log_file DESC, line_no DESC) AS rn
      FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1 AND sessionId = 182 AND userId = '10'
ORDER BY itemInSession
