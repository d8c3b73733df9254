-- Every user who played 'Lanterns Over Velmora', one row per user, by user id.
SELECT firstName AS first_name_of_user, lastName AS last_name_of_user
FROM (SELECT *, CAST(NULLIF(userId, '') AS INTEGER) AS uid,
             row_number() OVER (PARTITION BY song, CAST(NULLIF(userId, '') AS INTEGER)
                                ORDER BY log_file DESC, line_no DESC) AS rn
      FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1 AND song = 'Lanterns Over Velmora'
ORDER BY uid
