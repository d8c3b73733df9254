-- Users who confirmed a cancellation: first confirmation time, level then, distinct plays before it.
WITH c AS (
  SELECT userId, min(ts) AS t, arg_max(level, {'n': -ts, 'f': log_file, 'l': line_no}) AS lvl
  FROM listen_log WHERE page = 'Cancellation Confirmation' AND userId <> '' GROUP BY userId
)
SELECT c.userId, make_timestamp(c.t * 1000) AS churn_time, c.lvl AS level_at_churn,
       count(DISTINCT CASE WHEN p.ts < c.t THEN CAST(p.sessionId AS VARCHAR) || '|' || CAST(p.itemInSession AS VARCHAR) || '|' || CAST(p.ts AS VARCHAR) END) AS plays_before
FROM c LEFT JOIN listen_log p ON p.userId = c.userId AND p.page = 'NextSong'
GROUP BY c.userId, c.t, c.lvl
