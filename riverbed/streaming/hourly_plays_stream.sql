-- Song-play rows and distinct listeners per event-time hour, late rows in their own hour.
SELECT make_timestamp((ts // 3600000) * 3600000000) AS window_start,
       make_timestamp((ts // 3600000 + 1) * 3600000000) AS window_end,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2
