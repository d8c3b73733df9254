-- Trusted trainer readings at the same instant as any trusted accelerometer reading.
WITH acc AS (
  SELECT c.serialNumber, a.timeStamp FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
  WHERE c.shareWithResearchAsOfDate > 0
)
SELECT sensorReadingTime, serialNumber, reading FROM step_trainer_landing
WHERE serialNumber IN (SELECT serialNumber FROM acc) AND sensorReadingTime IN (SELECT timeStamp FROM acc)
