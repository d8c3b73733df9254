-- Accelerometer users with no exactly matching customer email, and whether a case-blind match exists.
SELECT a."user", count(*) AS readings, min(a.timeStamp) AS first_ts, max(a.timeStamp) AS last_ts,
       bool_or(lower(a."user") IN (SELECT lower(email) FROM customer_landing)) AS case_match
FROM accelerometer_landing a
WHERE a."user" NOT IN (SELECT email FROM customer_landing WHERE email IS NOT NULL)
GROUP BY a."user"
