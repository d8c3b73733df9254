-- Visits and distinct visitors of the six subscription pages, each page always listed.
SELECT p.page, count(l.page) AS visits, count(DISTINCT NULLIF(l.userId, '')) AS users
FROM (VALUES ('Upgrade'), ('Submit Upgrade'), ('Downgrade'), ('Submit Downgrade'), ('Cancel'),
             ('Cancellation Confirmation')) p(page)
LEFT JOIN listen_log l ON l.page = p.page
GROUP BY p.page
