-- Sessions per (level of the session's last action, duration bucket) with their mean distinct plays.
WITH s AS (
  SELECT sessionId, (max(ts) - min(ts)) / 1000.0 AS secs,
         count(DISTINCT CASE WHEN page = 'NextSong' THEN CAST(itemInSession AS VARCHAR) || '|' || CAST(ts AS VARCHAR) END) AS plays,
         arg_max(level, {'t': ts, 'f': log_file, 'l': line_no}) AS level
  FROM listen_log GROUP BY sessionId
)
SELECT level,
       CASE WHEN secs < 600 THEN '<10m' WHEN secs < 1800 THEN '10-30m' WHEN secs < 3600 THEN '30-60m'
            WHEN secs < 7200 THEN '1-2h' ELSE '2h+' END AS duration_bucket,
       count(*) AS sessions, avg(plays) AS mean_plays
FROM s GROUP BY 1, 2
