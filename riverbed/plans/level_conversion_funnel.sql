-- Per weekly cohort (Monday, UTC) of first-seen listeners: listeners and how many reach a paid level
-- within 7, 14 and 28 days of their first action.
WITH u AS (
  SELECT userId, min(ts) AS first_ts, min(ts) FILTER (WHERE level = 'paid') AS paid_ts
  FROM listen_log WHERE userId <> '' GROUP BY userId
)
SELECT CAST(date_trunc('week', CAST(make_timestamp(first_ts * 1000) AS DATE)) AS DATE) AS cohort_week,
       count(*) AS listeners,
       count(*) FILTER (WHERE paid_ts - first_ts <= 7 * CAST(86400000 AS BIGINT)) AS paid_within_7d,
       count(*) FILTER (WHERE paid_ts - first_ts <= 14 * CAST(86400000 AS BIGINT)) AS paid_within_14d,
       count(*) FILTER (WHERE paid_ts - first_ts <= 28 * CAST(86400000 AS BIGINT)) AS paid_within_28d
FROM u GROUP BY 1
