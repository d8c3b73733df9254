-- Time dimension: calendar parts of every fact row's start time (no dedup).
WITH plays AS (
  SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, song, artist, length
  FROM listen_log WHERE page = 'NextSong'
), fact AS (
  SELECT p.start_time FROM plays p
  LEFT JOIN (SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS dur FROM song_catalog) s
    ON p.song = s.title AND p.artist = s.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = s.dur
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM fact
