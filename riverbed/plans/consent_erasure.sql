-- Rows that each zone of the lake loses when customers who withdrew their research consent are erased.
WITH records AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM customer_landing),
current AS (
  SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY k ORDER BY lastUpdateDate DESC, customerName NULLS FIRST, email NULLS FIRST,
    phone NULLS FIRST, birthDay NULLS FIRST, serialNumber NULLS FIRST, registrationDate NULLS FIRST, shareWithResearchAsOfDate NULLS FIRST) = 1
), gone AS (
  SELECT k FROM current WHERE coalesce(shareWithResearchAsOfDate, 0) <= 0 AND k IN (SELECT k FROM records WHERE shareWithResearchAsOfDate > 0)
), trusted AS (SELECT *, k IN (SELECT k FROM gone) AS erased FROM records WHERE shareWithResearchAsOfDate > 0),
acc AS (SELECT t.serialNumber, t.erased, a.timeStamp FROM trusted t JOIN accelerometer_landing a ON t.email = a."user"),
devices AS (
  SELECT serialNumber FROM records WHERE k IN (SELECT k FROM gone) AND serialNumber NOT IN (SELECT serialNumber FROM acc WHERE NOT erased)
), rows_of AS (
  SELECT 'customer_trusted' AS zone_table, erased FROM trusted
  UNION ALL SELECT 'accelerometer_trusted', erased FROM acc
  UNION ALL SELECT 'customer_curated', erased FROM acc
  UNION ALL SELECT 'step_trainer_trusted', serialNumber IN (SELECT serialNumber FROM devices) FROM step_trainer_landing
    WHERE serialNumber IN (SELECT serialNumber FROM acc)
  UNION ALL SELECT 'machine_learning_curated', serialNumber IN (SELECT serialNumber FROM devices) FROM step_trainer_landing
    WHERE sensorReadingTime IN (SELECT timeStamp FROM acc)
)
SELECT zone_table, count(*) AS rows_before, count_if(erased) AS rows_removed, count_if(NOT erased) AS rows_after FROM rows_of GROUP BY zone_table
