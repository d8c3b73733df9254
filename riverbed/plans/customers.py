"""Customer audits: current records, consent timeline, shared devices, orphan readings and exports.

Customers are identified by ``email_key`` (email lower-cased, edge white space removed) wherever the
question is about a person rather than a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.keys import pseudonym
from riverbed.functions.text import email_key
from riverbed.functions.time import epoch_ms_to_utc_date
from riverbed.operators.sequence import counted_before
from riverbed.plans.lake import CUSTOMER_COLS, accelerometer_trusted, customer_trusted, zone_store

TIE_ORDER = ["customerName", "email", "phone", "birthDay", "serialNumber", "registrationDate",
             "shareWithResearchAsOfDate", "shareWithPublicAsOfDate"]


def customer_latest(customers: DataFrame) -> DataFrame:
    """One current record per ``email_key``: the largest ``lastUpdateDate``, ties to the smallest record.

    Ties compare (customerName, email, phone, birthDay, serialNumber, registrationDate, consent times)
    by code point with nulls first. It is one ``min`` over a struct led by the negated update time, so
    Spark aggregates map-side and a customer with a huge number of records never sorts in one task.
    """
    pick = F.min(F.struct(F.negative("lastUpdateDate").alias("__neg"), *[F.col(c) for c in TIE_ORDER],
                          F.col("lastUpdateDate")))
    return (customers.withColumn("email_key", email_key("email"))
            .groupBy("email_key").agg(F.count(F.lit(1)).alias("records"), pick.alias("__r"))
            .select("email_key", "records", *[F.col("__r")[c].alias(c) for c in CUSTOMER_COLS]))


def consent_daily(customers: DataFrame) -> DataFrame:
    """New research consenters per UTC day (first positive consent per customer) and the running total."""
    first = (customers.where(F.col("shareWithResearchAsOfDate") > 0)
             .groupBy(email_key("email").alias("k")).agg(F.min("shareWithResearchAsOfDate").alias("t")))
    per_day = first.groupBy(epoch_ms_to_utc_date("t").alias("day")).agg(F.count(F.lit(1)).alias("new_consenters"))
    # One row per day: the running total runs over a small, bounded table.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative", F.sum("new_consenters").over(w))


def shared_serial_numbers(customers: DataFrame) -> DataFrame:
    """Serial numbers held by records of two or more customers, with how many of them consented."""
    k = email_key("email")
    return (customers.groupBy("serialNumber")
            .agg(F.count_distinct(k).alias("customers"),
                 F.count_distinct(F.when(F.col("shareWithResearchAsOfDate") > 0, k)).alias("consenting"))
            .where(F.col("customers") >= 2))


def orphan_readings(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Accelerometer users matching no customer email exactly, and whether a case-blind match exists."""
    per_user = readings.groupBy("user").agg(F.count(F.lit(1)).alias("readings"),
                                            F.min("timeStamp").alias("first_ts"),
                                            F.max("timeStamp").alias("last_ts"))
    emails = customers.select(F.col("email").alias("__e")).distinct()
    lowered = customers.select(F.lower("email").alias("__l")).distinct().withColumn("__hit", F.lit(True))
    orphans = per_user.join(emails, per_user["user"] == emails["__e"], "left_anti")
    return (orphans.join(lowered, F.lower(orphans["user"]) == lowered["__l"], "left")
            .select("user", "readings", "first_ts", "last_ts",
                    F.coalesce("__hit", F.lit(False)).alias("case_match")))


def readings_before_consent(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Per (email, consent time) of trusted customers with readings: readings, those before consent, first reading.

    Each record of a customer with the same consent time counts the readings once more, as the trusted zone holds them.
    """
    consent = "shareWithResearchAsOfDate"
    records = trusted.groupBy("email", consent).agg(F.count(F.lit(1)).alias("records"))
    counts = counted_before(readings.select(F.col("user").alias("email"), "timeStamp"), records.select("email", consent), "email", "timeStamp", consent)
    return counts.join(records, ["email", consent]).select(
        "email", consent, (F.col("events") * F.col("records")).alias("readings"), (F.col("before") * F.col("records")).alias("before_consent"),
        F.col("first").alias("first_reading"))


def research_export(readings_trusted: DataFrame) -> DataFrame:
    """Consented readings without personal data: pseudonymous key, device and reading; from consent on."""
    return (readings_trusted.where(F.col("timeStamp") >= F.col("shareWithResearchAsOfDate"))
            .select(pseudonym("email").alias("user_key"), "serialNumber", "timeStamp", "x", "y", "z")
            .distinct())


# ---- jobs ------------------------------------------------------------------------------------------------

def customer_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current customer table and return it."""
    return zone_store(spark).replace("customer_latest", customer_latest(inputs.customer_landing(spark, folder)))


def consent_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return consent_daily(inputs.customer_landing(spark, folder))


def shared_serial_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_serial_numbers(inputs.customer_landing(spark, folder))


def orphan_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_readings(inputs.accelerometer_landing(spark, folder), inputs.customer_landing(spark, folder))


def _readings_trusted(spark: SparkSession, folder: str) -> DataFrame:
    return accelerometer_trusted(customer_trusted(inputs.customer_landing(spark, folder)),
                                 inputs.accelerometer_landing(spark, folder))


def readings_before_consent_job(spark: SparkSession, folder: str) -> DataFrame:
    return readings_before_consent(customer_trusted(inputs.customer_landing(spark, folder)), inputs.accelerometer_landing(spark, folder))


def research_export_pseudonymous_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pseudonymous research export as Parquet and return it."""
    return zone_store(spark).replace("research_export", research_export(_readings_trusted(spark, folder)))


def consent_revocations(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Customers whose current record withdraws research consent that an earlier record gave.

    The current record is the one ``customer_latest`` keeps. ``trusted_readings`` counts the rows the
    trusted readings zone holds for the customer (consenting records joined to readings by exact email),
    which incremental loads never revisit when consent is withdrawn.
    """
    latest = customer_latest(customers).select(
        "email_key", F.col("shareWithResearchAsOfDate").alias("current_consent"),
        F.col("lastUpdateDate").alias("current_update"))
    keyed = customers.withColumn("email_key", email_key("email"))
    consented = (keyed.where(F.col("shareWithResearchAsOfDate") > 0).groupBy("email_key")
                 .agg(F.max("shareWithResearchAsOfDate").alias("consented_at")))
    revoked = (latest.join(consented, "email_key")
               .where(F.col("current_consent").isNull() | (F.col("current_consent") <= 0)))
    # Counting per user first leaves one row to join for a customer with very many readings.
    per_user = readings.groupBy(F.col("user").alias("email")).agg(F.count(F.lit(1)).alias("n"))
    held = (customer_trusted(customers).join(per_user, "email")
            .groupBy(email_key("email").alias("email_key")).agg(F.sum("n").alias("trusted_readings")))
    return (revoked.join(held, "email_key", "left")
            .select("email_key", "consented_at", "current_update",
                    F.coalesce("trusted_readings", F.lit(0)).cast("long").alias("trusted_readings")))


def consent_revocations_job(spark: SparkSession, folder: str) -> DataFrame:
    return consent_revocations(inputs.customer_landing(spark, folder), inputs.accelerometer_landing(spark, folder))
