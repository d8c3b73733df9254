-- Per month and artist: paid plays, their listeners, the share of all paid plays, and the mean share among listeners.
WITH latest AS (
  SELECT * FROM listen_log WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file DESC, line_no DESC) = 1
), songs AS (
  SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur, min((song_id, artist_id)) AS m FROM song_catalog GROUP BY ALL
), paid AS (
  SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, userId, m[2] AS artistid
  FROM latest p LEFT JOIN songs s ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.dur
  WHERE userId <> '' AND level = 'paid'
), months AS (
  SELECT month, count(*) AS plays, count(DISTINCT userId) AS listeners FROM paid GROUP BY month
), totals AS (
  SELECT month, userId, count(*) AS n FROM paid GROUP BY ALL
), shares AS (
  SELECT p.month, p.userId, p.artistid, count(*) AS plays, count(*) / any_value(t.n) AS share
  FROM paid p JOIN totals t ON p.month = t.month AND p.userId = t.userId GROUP BY ALL
)
SELECT s.month, s.artistid, (SELECT min(artist_name) FROM song_catalog c WHERE c.artist_id = s.artistid) AS artist_name,
       CAST(sum(s.plays) AS BIGINT) AS plays, count(*) AS listeners, sum(s.plays) / any_value(m.plays) AS pool_share,
       sum(s.share) / any_value(m.listeners) AS listener_share
FROM shares s JOIN months m ON s.month = m.month GROUP BY s.month, s.artistid
