-- Trusted customer records with at least one accelerometer reading (exact email = user).
SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate, shareWithResearchAsOfDate, shareWithPublicAsOfDate FROM customer_landing c
WHERE c.shareWithResearchAsOfDate > 0 AND c.email IN (SELECT "user" FROM accelerometer_landing)
