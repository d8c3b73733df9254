-- Customers whose current record (latest update, ties to the smallest record) withdraws research
-- consent an earlier record gave, with the trusted readings still held for them.
WITH c AS (
  SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM customer_landing
), latest AS (
  SELECT email_key, shareWithResearchAsOfDate AS current_consent, lastUpdateDate AS current_update
  FROM (SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY lastUpdateDate DESC,
          customerName ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, birthDay ASC NULLS FIRST,
          serialNumber ASC NULLS FIRST, registrationDate ASC NULLS FIRST,
          shareWithResearchAsOfDate ASC NULLS FIRST, shareWithPublicAsOfDate ASC NULLS FIRST) AS rn FROM c)
  WHERE rn = 1
), consented AS (
  SELECT email_key, max(shareWithResearchAsOfDate) AS consented_at FROM c
  WHERE shareWithResearchAsOfDate > 0 GROUP BY email_key
), revoked AS (
  SELECT l.email_key, k.consented_at, l.current_update FROM latest l JOIN consented k USING (email_key)
  WHERE l.current_consent IS NULL OR l.current_consent <= 0
), held AS (
  SELECT c.email_key, count(*) AS trusted_readings
  FROM c JOIN accelerometer_landing a ON c.email = a."user"
  WHERE c.shareWithResearchAsOfDate > 0 GROUP BY c.email_key
)
SELECT r.email_key, r.consented_at, r.current_update, coalesce(h.trusted_readings, 0) AS trusted_readings
FROM revoked r LEFT JOIN held h USING (email_key)
