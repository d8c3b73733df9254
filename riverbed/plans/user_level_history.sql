-- Each user's level as validity intervals, one row per unbroken run of the same level.
WITH r AS (
  SELECT userId, level, ts, log_file, line_no,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, log_file, line_no) AS prev
  FROM listen_log WHERE userId <> ''
), s AS (SELECT * FROM r WHERE prev IS NULL OR prev <> level)
SELECT userId, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts, log_file, line_no) * 1000) AS valid_to
FROM s
