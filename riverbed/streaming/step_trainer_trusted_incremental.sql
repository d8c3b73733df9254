-- Trusted trainer zone after every landed file: readings of devices of curated customers.
SELECT sensorReadingTime, serialNumber, reading FROM step_trainer_landing
WHERE serialNumber IN (
  SELECT c.serialNumber FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
  WHERE c.shareWithResearchAsOfDate > 0)
