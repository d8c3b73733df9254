-- Per log file day: rows, rows whose UTC event day is earlier, and the largest delay in days.
WITH r AS (
  SELECT CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd,
         CAST(make_timestamp(ts * 1000) AS DATE) AS ed
  FROM listen_log
)
SELECT fd AS file_day, count(*) AS rows, count(*) FILTER (WHERE ed < fd) AS late_rows,
       CAST(max(greatest(date_diff('day', ed, fd), 0)) AS INTEGER) AS max_delay_days
FROM r GROUP BY fd
