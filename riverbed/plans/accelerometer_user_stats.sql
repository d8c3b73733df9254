-- Per phone user: readings, active period and mean and maximum movement magnitude.
SELECT "user", count(*) AS readings, min(timeStamp) AS first_ts, max(timeStamp) AS last_ts,
       avg(CASE WHEN x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL THEN sqrt(x*x + y*y + z*z) END) AS mean_magnitude,
       max(CASE WHEN x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL THEN sqrt(x*x + y*y + z*z) END) AS max_magnitude
FROM accelerometer_landing GROUP BY 1
