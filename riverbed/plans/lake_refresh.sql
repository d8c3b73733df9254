-- Row counts of the five lake zones written in dependency order.
WITH trusted AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0),
acc AS (SELECT t.serialNumber, a.timeStamp FROM trusted t JOIN accelerometer_landing a ON t.email = a."user")
SELECT 'customer_trusted' AS zone_table, (SELECT count(*) FROM trusted) AS row_count
UNION ALL SELECT 'accelerometer_trusted', (SELECT count(*) FROM acc)
UNION ALL SELECT 'customer_curated', (SELECT count(*) FROM acc)
UNION ALL SELECT 'step_trainer_trusted',
  (SELECT count(*) FROM step_trainer_landing WHERE serialNumber IN (SELECT serialNumber FROM acc))
UNION ALL SELECT 'machine_learning_curated',
  (SELECT count(*) FROM step_trainer_landing WHERE sensorReadingTime IN (SELECT timeStamp FROM acc))
