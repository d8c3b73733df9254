-- Readings of trusted customers joined on email = user (exact), customer columns then reading columns.
SELECT c.customerName, c.email, c.phone, c.birthDay, c.serialNumber, c.registrationDate, c.lastUpdateDate,
       c.shareWithResearchAsOfDate, c.shareWithPublicAsOfDate, a."user", a.timeStamp, a.x, a.y, a.z
FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
WHERE c.shareWithResearchAsOfDate > 0
