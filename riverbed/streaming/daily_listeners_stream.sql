-- Song-play rows, distinct listeners and distinct paying listeners per UTC day.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners,
       count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
