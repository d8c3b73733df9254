-- Per app session: user, distinct actions, distinct plays and time span.
SELECT sessionId, max(NULLIF(userId, '')) AS user_id, count(DISTINCT itemInSession) AS actions,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN CAST(itemInSession AS VARCHAR) || '|' || CAST(ts AS VARCHAR) END) AS plays,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS span_seconds
FROM listen_log GROUP BY sessionId
