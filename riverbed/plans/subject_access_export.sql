-- Per customer and source table: the rows held and their first and last time.
WITH records AS (
  SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM customer_landing WHERE email IS NOT NULL
), held AS (
  SELECT email_key, 'customer_landing' AS source_table, lastUpdateDate AS t FROM records
  UNION ALL
  SELECT lower(regexp_replace("user", '^\s+|\s+$', '', 'g')), 'accelerometer_landing', timeStamp FROM accelerometer_landing
  WHERE lower(regexp_replace("user", '^\s+|\s+$', '', 'g')) IN (SELECT email_key FROM records)
  UNION ALL
  SELECT o.email_key, 'step_trainer_landing', s.sensorReadingTime
  FROM step_trainer_landing s JOIN (SELECT DISTINCT email_key, serialNumber FROM records) o ON s.serialNumber = o.serialNumber
)
SELECT email_key, source_table, count(*) AS rows_held, min(t) AS first_time, max(t) AS last_time FROM held GROUP BY ALL
