-- Listeners with a moment at which several of their sessions play. Between two neighbouring starts or ends
-- nothing changes, so it is enough to count the sessions that play from each such moment to the next.
WITH latest AS (
  SELECT * FROM listen_log WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file DESC, line_no DESC) = 1
), plays AS (
  SELECT userId, sessionId, ts * 1000 AS a, ts * 1000 + CAST(round(length * 1e6) AS BIGINT) AS b
  FROM latest WHERE userId <> '' AND length > 0 AND NOT isnan(length)
), moments AS (SELECT userId, a AS t FROM plays UNION SELECT userId, b FROM plays),
parts AS (SELECT userId, t, lead(t) OVER (PARTITION BY userId ORDER BY t) AS u FROM moments),
counted AS (
  SELECT q.userId, t, u, count(DISTINCT sessionId) AS n
  FROM parts q JOIN plays p ON p.userId = q.userId AND p.a <= t AND p.b > t GROUP BY ALL
)
SELECT userId, max(n) AS peak_sessions, make_timestamp(min(t)) AS first_overlap, CAST(sum(u - t) / 1e6 AS DOUBLE) AS overlap_seconds
FROM counted WHERE n >= 2 GROUP BY userId
