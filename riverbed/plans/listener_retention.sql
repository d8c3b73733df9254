-- Per weekly cohort (Monday, UTC) of new listeners: how many play songs in each later week.
WITH weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', CAST(make_timestamp(ts * 1000) AS DATE)) AS DATE) AS week
  FROM listen_log WHERE page = 'NextSong' AND userId <> ''
),
cohorts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, cohort_size,
       count(*) AS active, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (userId) JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
