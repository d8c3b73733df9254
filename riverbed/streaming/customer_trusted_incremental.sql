-- Trusted customer zone after every landed file is processed: consented customers, repeats kept.
SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate, shareWithResearchAsOfDate, shareWithPublicAsOfDate FROM customer_landing WHERE shareWithResearchAsOfDate > 0
