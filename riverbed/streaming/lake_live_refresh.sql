-- Rows per zone and device serial number of the lake, over all customers and readings landed so far.
WITH trusted AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0),
acc AS (SELECT t.serialNumber, a.timeStamp FROM trusted t JOIN accelerometer_landing a ON t.email = a."user"),
zones AS (
  SELECT 'customer_trusted' AS zone_table, serialNumber FROM trusted
  UNION ALL SELECT 'accelerometer_trusted', serialNumber FROM acc
  UNION ALL SELECT 'customer_curated', serialNumber FROM acc
  UNION ALL SELECT 'step_trainer_trusted', serialNumber FROM step_trainer_landing
    WHERE serialNumber IN (SELECT serialNumber FROM acc)
  UNION ALL SELECT 'machine_learning_curated', serialNumber FROM step_trainer_landing
    WHERE sensorReadingTime IN (SELECT timeStamp FROM acc))
SELECT zone_table, serialNumber, count(*) AS row_count FROM zones GROUP BY ALL
