-- Consented readings from consent on, keyed by SHA-256 of the email, without personal data.
SELECT DISTINCT sha256(c.email) AS user_key, c.serialNumber, a.timeStamp, a.x, a.y, a.z
FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
WHERE c.shareWithResearchAsOfDate > 0 AND a.timeStamp >= c.shareWithResearchAsOfDate
