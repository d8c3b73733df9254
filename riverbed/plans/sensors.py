"""Sensor summaries: per-device days, per-user profiles, per-minute motion and trainer/phone coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.time import epoch_ms_floor_minute, epoch_ms_to_utc_date


def magnitude() -> Column:
    """Length of the (x, y, z) vector; null unless all three are present."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    return F.when(x.isNotNull() & y.isNotNull() & z.isNotNull(), F.sqrt(x * x + y * y + z * z))


def device_daily_activity(trainer: DataFrame) -> DataFrame:
    """Per step-trainer device and UTC day: readings, distinct instants, mean and null readings."""
    return (trainer.groupBy("serialNumber", epoch_ms_to_utc_date("sensorReadingTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("sensorReadingTime").alias("instants"),
                 F.avg("reading").alias("mean_reading"),
                 F.count_if(F.col("reading").isNull()).alias("null_readings")))


def accelerometer_user_stats(readings: DataFrame) -> DataFrame:
    """Per phone user: readings, active period and mean and maximum movement magnitude."""
    m = magnitude()
    return (readings.groupBy("user")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("timeStamp").alias("first_ts"),
                 F.max("timeStamp").alias("last_ts"), F.avg(m).alias("mean_magnitude"),
                 F.max(m).alias("max_magnitude")))


def accelerometer_minute_stats(readings: DataFrame) -> DataFrame:
    """Per user and event-time minute: readings and mean movement magnitude."""
    return (readings.groupBy("user", epoch_ms_floor_minute("timeStamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(magnitude()).alias("mean_magnitude")))


def trainer_reading_coverage(trainer: DataFrame, customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Per trainer device: readings, owners, distinct instants and instants matched by an owner's phone.

    Owners are the customer emails on records with the device's serial. Every step is an aggregate or
    an equi-join on deduplicated keys, so no device's readings are gathered in one place.
    """
    owners = customers.select("serialNumber", F.col("email").alias("owner")).distinct()
    phone_instants = readings.select(F.col("user").alias("owner"), F.col("timeStamp").alias("t")).distinct()
    owner_instants = owners.join(phone_instants, "owner").select("serialNumber", "t").distinct()
    instants = trainer.select("serialNumber", F.col("sensorReadingTime").alias("t")).distinct()
    matched = (instants.join(owner_instants, ["serialNumber", "t"], "left_semi")
               .groupBy("serialNumber").agg(F.count(F.lit(1)).alias("matched_instants")))
    per_device = (trainer.groupBy("serialNumber")
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.count_distinct("sensorReadingTime").alias("instants")))
    owner_counts = owners.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("owners"))
    return (per_device.join(owner_counts, "serialNumber", "left").join(matched, "serialNumber", "left")
            .select("serialNumber", "readings", F.coalesce("owners", F.lit(0)).alias("owners"),
                    "instants", F.coalesce("matched_instants", F.lit(0)).alias("matched_instants")))


def device_daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return device_daily_activity(inputs.step_trainer_landing(spark, folder))


def accelerometer_user_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return accelerometer_user_stats(inputs.accelerometer_landing(spark, folder))


def accelerometer_minute_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return accelerometer_minute_stats(inputs.accelerometer_landing(spark, folder))


def trainer_reading_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return trainer_reading_coverage(inputs.step_trainer_landing(spark, folder),
                                    inputs.customer_landing(spark, folder),
                                    inputs.accelerometer_landing(spark, folder))
