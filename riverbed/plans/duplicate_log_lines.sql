-- Log lines delivered more than once (equal in every column), with their copy count.
SELECT log_file, line_no, count(*) AS copies FROM listen_log
GROUP BY log_file, line_no, artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) >= 2
