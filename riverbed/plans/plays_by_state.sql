-- Distinct plays and listeners per state code (after the last ', ' of the location, up to a '-').
WITH plays AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                              ORDER BY log_file DESC, line_no DESC) AS rn
                 FROM listen_log WHERE page = 'NextSong') WHERE rn = 1
)
SELECT CASE WHEN strpos(location, ', ') > 0 THEN split_part(regexp_extract(location, '.*, (.*)$', 1), '-', 1) END AS state,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM plays GROUP BY 1
