-- Distinct plays (values of each play's last-written row) and listeners per UTC day and level.
WITH plays AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                              ORDER BY log_file DESC, line_no DESC) AS rn
                 FROM listen_log WHERE page = 'NextSong') WHERE rn = 1
)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM plays GROUP BY 1, 2
