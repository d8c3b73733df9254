-- Per listener: distinct plays, songs, listening seconds, active period, sessions and latest level.
WITH plays AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                              ORDER BY log_file DESC, line_no DESC) AS rn
                 FROM listen_log WHERE page = 'NextSong') WHERE rn = 1
)
SELECT userId, count(*) AS plays, count(DISTINCT {'s': song, 'a': artist}) AS songs, sum(length) AS listen_seconds,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play,
       count(DISTINCT sessionId) AS sessions,
       arg_max(level, {'t': ts, 'f': log_file, 'l': line_no}) AS latest_level
FROM plays WHERE userId <> '' GROUP BY userId
