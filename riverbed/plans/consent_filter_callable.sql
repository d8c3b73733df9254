-- Landing customers kept by the research-consent rule (consent time present and above zero).
SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate, shareWithResearchAsOfDate, shareWithPublicAsOfDate FROM customer_landing WHERE shareWithResearchAsOfDate > 0
