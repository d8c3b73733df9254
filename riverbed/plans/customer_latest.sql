-- One current record per customer (email lower-cased and trimmed): latest update, ties to the smallest record.
WITH c AS (
  SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM customer_landing
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY email_key) AS records,
         row_number() OVER (PARTITION BY email_key ORDER BY lastUpdateDate DESC,
           customerName ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, birthDay ASC NULLS FIRST,
           serialNumber ASC NULLS FIRST, registrationDate ASC NULLS FIRST,
           shareWithResearchAsOfDate ASC NULLS FIRST, shareWithPublicAsOfDate ASC NULLS FIRST) AS rn
  FROM c
)
SELECT email_key, records, customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
       shareWithResearchAsOfDate, shareWithPublicAsOfDate
FROM ranked WHERE rn = 1
