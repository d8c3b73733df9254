-- Each user's distinct play instants grouped into sessions split by more than 30 minutes of inactivity.
WITH i AS (SELECT DISTINCT userId, ts FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS start
  FROM i WINDOW w AS (PARTITION BY userId ORDER BY ts)
), s AS (
  SELECT *, sum(start) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT userId, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS plays
FROM s GROUP BY userId, sid
