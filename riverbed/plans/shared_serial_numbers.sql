-- Serial numbers held by two or more customers, with how many of them consented to research.
SELECT serialNumber,
       count(DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS customers,
       count(DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) FILTER (WHERE shareWithResearchAsOfDate > 0) AS consenting
FROM customer_landing GROUP BY serialNumber
HAVING count(DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) >= 2
