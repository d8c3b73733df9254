-- Distinct plays and listeners per weekday (Sunday 0) and hour of the play's whole-second start time.
WITH plays AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                              ORDER BY log_file DESC, line_no DESC) AS rn
                 FROM listen_log WHERE page = 'NextSong') WHERE rn = 1
)
SELECT CAST(dayofweek(make_timestamp((ts // 1000) * 1000000)) AS INTEGER) AS weekday,
       CAST(hour(make_timestamp((ts // 1000) * 1000000)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM plays GROUP BY 1, 2
