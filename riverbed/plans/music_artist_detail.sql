-- Title-listener keyed table: per (title, user) the names of the row written last.
SELECT firstName AS first_name_of_user, lastName AS last_name_of_user, song AS song_title,
       CAST(NULLIF(userId, '') AS INTEGER) AS user_id
FROM (SELECT *, row_number() OVER (PARTITION BY song, CAST(NULLIF(userId, '') AS INTEGER)
                                   ORDER BY log_file DESC, line_no DESC) AS rn
      FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1
