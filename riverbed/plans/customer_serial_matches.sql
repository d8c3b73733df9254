-- Curated rows (trusted customer x reading) paired with landing customers of the same serial number.
WITH curated AS (
  SELECT c.customerName, c.email, c.phone, c.birthDay, c.serialNumber, c.registrationDate, c.lastUpdateDate,
         c.shareWithResearchAsOfDate, c.shareWithPublicAsOfDate, a."user", a.timeStamp, a.x, a.y, a.z
  FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
  WHERE c.shareWithResearchAsOfDate > 0
)
SELECT k.*, r.customerName AS right_customerName, r.email AS right_email, r.phone AS right_phone,
       r.birthDay AS right_birthDay, r.serialNumber AS right_serialNumber,
       r.registrationDate AS right_registrationDate, r.lastUpdateDate AS right_lastUpdateDate,
       r.shareWithResearchAsOfDate AS right_shareWithResearchAsOfDate,
       r.shareWithPublicAsOfDate AS right_shareWithPublicAsOfDate
FROM curated k JOIN customer_landing r ON k.serialNumber = r.serialNumber
