-- Per step-trainer device and UTC day: readings, distinct instants, mean reading and null readings.
SELECT serialNumber, CAST(to_timestamp(sensorReadingTime / 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS readings, count(DISTINCT sensorReadingTime) AS instants, avg(reading) AS mean_reading,
       count(*) FILTER (WHERE reading IS NULL) AS null_readings
FROM step_trainer_landing GROUP BY 1, 2
