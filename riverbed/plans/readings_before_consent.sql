-- Trusted readings per (email, consent time): count, readings before consent, first reading.
SELECT c.email, c.shareWithResearchAsOfDate, count(*) AS readings,
       count(*) FILTER (WHERE a.timeStamp < c.shareWithResearchAsOfDate) AS before_consent,
       min(a.timeStamp) AS first_reading
FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
WHERE c.shareWithResearchAsOfDate > 0
GROUP BY 1, 2
