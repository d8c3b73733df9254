-- Landing trainer readings at the same instant as any trusted accelerometer reading.
SELECT sensorReadingTime, serialNumber, reading FROM step_trainer_landing
WHERE sensorReadingTime IN (
  SELECT a.timeStamp FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
  WHERE c.shareWithResearchAsOfDate > 0)
