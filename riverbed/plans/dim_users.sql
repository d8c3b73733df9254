-- Users dimension: distinct attribute combinations among song plays.
SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS userid, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
