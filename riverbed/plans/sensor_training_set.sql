-- Step-trainer distances with the phone movement of the consenting owner at the same instant.
WITH phone AS (
  SELECT DISTINCT c.email, c.serialNumber, a.timeStamp AS t, a.x, a.y, a.z
  FROM customer_landing c JOIN accelerometer_landing a ON a."user" = c.email
  WHERE c.shareWithResearchAsOfDate > 0 AND a.timeStamp >= c.shareWithResearchAsOfDate AND a.x IS NOT NULL AND a.y IS NOT NULL AND a.z IS NOT NULL
), readings AS (SELECT DISTINCT email, t, x, y, z FROM phone),
motion AS (
  SELECT email, t, avg(sqrt(x * x + y * y + z * z)) OVER (PARTITION BY email ORDER BY t RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW) AS motion_5s
  FROM readings
), moments AS (SELECT email, t, any_value(motion_5s) AS motion_5s FROM motion GROUP BY email, t)
SELECT DISTINCT sha256(p.email) AS user_key, p.serialNumber, p.t AS reading_time, s.reading AS distance, p.x, p.y, p.z, m.motion_5s
FROM phone p JOIN moments m ON m.email = p.email AND m.t = p.t
JOIN step_trainer_landing s ON s.serialNumber = p.serialNumber AND s.sensorReadingTime = p.t AND s.reading IS NOT NULL
