-- Per trainer device: readings, owners, distinct instants and instants matched by an owner's phone reading.
WITH owners AS (SELECT DISTINCT serialNumber, email FROM customer_landing),
matched AS (
  SELECT t.serialNumber, count(DISTINCT t.sensorReadingTime) AS matched_instants
  FROM step_trainer_landing t
  WHERE EXISTS (SELECT 1 FROM owners o JOIN accelerometer_landing a ON a."user" = o.email
                WHERE o.serialNumber = t.serialNumber AND a.timeStamp = t.sensorReadingTime)
  GROUP BY 1
)
SELECT t.serialNumber, count(*) AS readings,
       coalesce((SELECT count(*) FROM owners o WHERE o.serialNumber = t.serialNumber), 0) AS owners,
       count(DISTINCT t.sensorReadingTime) AS instants,
       coalesce(max(m.matched_instants), 0) AS matched_instants
FROM step_trainer_landing t LEFT JOIN matched m ON m.serialNumber = t.serialNumber
GROUP BY t.serialNumber
