-- One row per song play from its last-written log line, with the matching catalog song of the smallest ids.
WITH latest AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_log WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY log_file DESC, line_no DESC) = 1
), songs AS (
  SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur, min((song_id, artist_id)) AS m FROM song_catalog GROUP BY ALL
)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, ts, CAST(sessionId AS INTEGER) AS sessionid, CAST(itemInSession AS INTEGER) AS iteminsession,
       md5(CAST(sessionId AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS playid, start_time, CAST(NULLIF(userId, '') AS INTEGER) AS userid,
       level, m[1] AS songid, m[2] AS artistid, location, userAgent AS user_agent
FROM latest p LEFT JOIN songs s ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.dur
