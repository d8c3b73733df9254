-- New research consenters per UTC day and the running total.
WITH first AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k, min(shareWithResearchAsOfDate) AS t
  FROM customer_landing WHERE shareWithResearchAsOfDate > 0 GROUP BY 1
), per_day AS (
  SELECT CAST(to_timestamp(t / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS new_consenters
  FROM first GROUP BY 1
)
SELECT day, new_consenters, CAST(sum(new_consenters) OVER (ORDER BY day) AS BIGINT) AS cumulative FROM per_day
