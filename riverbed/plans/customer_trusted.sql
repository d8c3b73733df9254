-- Customers who agreed to research use: consent time above zero, all columns, repeats kept.
SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate, shareWithResearchAsOfDate, shareWithPublicAsOfDate FROM customer_landing WHERE shareWithResearchAsOfDate > 0
