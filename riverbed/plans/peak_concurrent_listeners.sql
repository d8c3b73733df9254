-- Most and average listeners per hour. Between two neighbouring starts, ends or full hours nothing changes.
WITH latest AS (
  SELECT * FROM listen_log WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file DESC, line_no DESC) = 1
), plays AS (
  SELECT userId, ts * 1000 AS a, ts * 1000 + CAST(round(length * 1e6) AS BIGINT) AS b
  FROM latest WHERE userId <> '' AND length > 0 AND NOT isnan(length)
), moments AS (
  SELECT a AS t FROM plays UNION SELECT b FROM plays
  UNION SELECT unnest(range(a // 3600000000 + 1, b // 3600000000 + 1)) * 3600000000 FROM plays
), parts AS (SELECT t, lead(t) OVER (ORDER BY t) AS u FROM moments),
counted AS (SELECT t, u, count(DISTINCT userId) AS n FROM parts JOIN plays ON a <= t AND b > t GROUP BY ALL)
SELECT make_timestamp(t // 3600000000 * 3600000000) AS hour, max(n) AS peak_listeners,
       make_timestamp(arg_min(t, (-n, t))) AS peak_at, CAST(sum(n * (u - t)) / 3.6e9 AS DOUBLE) AS average_listeners
FROM counted GROUP BY t // 3600000000
