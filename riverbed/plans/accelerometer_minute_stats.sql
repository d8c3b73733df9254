-- Per user and event-time minute: readings and mean movement magnitude.
SELECT "user", make_timestamp(CAST(floor(timeStamp / 60000) AS BIGINT) * 60000000) AS minute,
       count(*) AS readings,
       avg(CASE WHEN x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL THEN sqrt(x*x + y*y + z*z) END) AS mean_magnitude
FROM accelerometer_landing GROUP BY 1, 2
