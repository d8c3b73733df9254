"""Sensor data lake: landing -> trusted -> curated zones, gated on research consent.

Zone order follows the inputs: trusted customers feed trusted readings and curated customers, curated
customers feed trusted trainer readings, and trusted readings feed the machine-learning zone. Joins that
only keep rows (curated customers, trainer readings, machine-learning rows) are ``left_semi`` joins:
the key set never travels to the driver, and repeated keys on the right add no rows.

Two behaviours are kept on purpose and stated where they apply: trusted readings keep readings taken
before the consent time together with name, email and phone; and the machine-learning zone built from
landing trainer readings matches them on time alone, so devices of non-consenting customers can pass
(``machine_learning_curated_consented`` closes that gap).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs, schemas
from riverbed.operators.quality import row_count_report
from riverbed.operators.relational import (filter_with_function, inner_join_on, inner_join_prefixed,
                                           research_consented, semi_join)
from riverbed.session import job_dir
from riverbed.sinks.tables import TableStore

CUSTOMER_COLS = schemas.CUSTOMER.fieldNames()
READING_COLS = schemas.ACCELEROMETER.fieldNames()
TRAINER_COLS = schemas.STEP_TRAINER.fieldNames()


# ---- zone transformations --------------------------------------------------------------------------------

def customer_trusted(customers: DataFrame) -> DataFrame:
    """Customers who agreed to research use (consent time above zero), all nine columns, repeats kept."""
    return research_consented(customers).select(*CUSTOMER_COLS)


def accelerometer_trusted(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of trusted customers (email = user, exact text), each carrying the customer's columns.

    One row per matching (customer record, reading) pair. Readings before the consent time are kept,
    as are name, email and phone.
    """
    joined = inner_join_on(trusted.select(*CUSTOMER_COLS), readings.select(*READING_COLS), "email", "user")
    return joined.select(*CUSTOMER_COLS, *READING_COLS)


def customer_curated(trusted: DataFrame, readings: DataFrame, customers_only: bool = False) -> DataFrame:
    """Curated customers.

    By default the zone keeps the layout of ``accelerometer_trusted`` (one row per reading).
    ``customers_only=True`` gives one row per trusted customer record with at least one reading.
    """
    if customers_only:
        return semi_join(trusted.select(*CUSTOMER_COLS), readings, "email", "user")
    return accelerometer_trusted(trusted, readings)


def customer_serial_matches(curated: DataFrame, customers: DataFrame) -> DataFrame:
    """Curated rows paired with landing customers of the same serial number, right columns prefixed.

    Landing customers without consent can appear, and a shared serial multiplies rows; the trainer
    zone itself is ``step_trainer_trusted``.
    """
    return inner_join_prefixed(curated, customers.select(*CUSTOMER_COLS), "serialNumber", "right_")


def step_trainer_trusted(trainer: DataFrame, curated: DataFrame) -> DataFrame:
    """Trainer readings whose serial number belongs to a curated customer; repeats kept."""
    return semi_join(trainer.select(*TRAINER_COLS), curated, "serialNumber")


def machine_learning_curated(trainer: DataFrame, readings_trusted: DataFrame) -> DataFrame:
    """Trainer readings taken at the same instant as any trusted accelerometer reading.

    Matching is on time alone, of any customer: given landing trainer readings, devices of
    non-consenting customers can pass; given trusted ones (``machine_learning_curated_consented``) the
    zone is consent-safe.
    """
    return semi_join(trainer.select(*TRAINER_COLS), readings_trusted, "sensorReadingTime", "timeStamp")


def research_consent_rule(record) -> bool:
    """The research-consent rule as a function of one whole record: consent time present and above zero."""
    t = record["shareWithResearchAsOfDate"]
    return t is not None and t > 0


def consent_filter(customers: DataFrame, keep: Callable[[object], bool] = research_consent_rule) -> DataFrame:
    """Customers kept by a caller-supplied function of the whole record."""
    return filter_with_function(customers.select(*CUSTOMER_COLS), keep)


# ---- jobs ------------------------------------------------------------------------------------------------

def zone_store(spark: SparkSession) -> TableStore:
    """The lake's zones as named tables. A rerun publishes a new version of a zone in place of the old."""
    return TableStore(spark, job_dir(spark, "lake"))


def _write_parquet_zone(spark: SparkSession, zone: str, df: DataFrame) -> DataFrame:
    return zone_store(spark).replace(zone, df)


def _write_json_zone(spark: SparkSession, zone: str, df: DataFrame) -> DataFrame:
    return zone_store(spark).replace(zone, df, fmt="json")


def _trusted_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (customer_trusted(inputs.customer_landing(spark, folder)),
            inputs.accelerometer_landing(spark, folder))


def customer_trusted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write trusted customers as a JSON zone (a rerun publishes a new version in its place) and return them."""
    return _write_json_zone(spark, "customer_trusted", customer_trusted(inputs.customer_landing(spark, folder)))


def accelerometer_trusted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write trusted readings as Parquet and return them."""
    trusted, readings = _trusted_inputs(spark, folder)
    return _write_parquet_zone(spark, "accelerometer_trusted", accelerometer_trusted(trusted, readings))


def customer_curated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write curated customers (one row per reading) and return them."""
    trusted, readings = _trusted_inputs(spark, folder)
    return _write_parquet_zone(spark, "customer_curated", customer_curated(trusted, readings))


def customer_curated_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write curated customers as intended (trusted records with a reading, no reading columns)."""
    trusted, readings = _trusted_inputs(spark, folder)
    return _write_parquet_zone(spark, "customer_curated_distinct",
                               customer_curated(trusted, readings, customers_only=True))


def customer_serial_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write curated rows paired with landing customers of the same serial number."""
    trusted, readings = _trusted_inputs(spark, folder)
    out = customer_serial_matches(customer_curated(trusted, readings), inputs.customer_landing(spark, folder))
    return _write_parquet_zone(spark, "customer_serial_matches", out)


def step_trainer_trusted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write trainer readings of curated customers' devices and return them."""
    trusted, readings = _trusted_inputs(spark, folder)
    out = step_trainer_trusted(inputs.step_trainer_landing(spark, folder),
                               customer_curated(trusted, readings, customers_only=True))
    return _write_parquet_zone(spark, "step_trainer_trusted", out)


def machine_learning_curated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the machine-learning zone from landing trainer readings matched on time."""
    trusted, readings = _trusted_inputs(spark, folder)
    out = machine_learning_curated(inputs.step_trainer_landing(spark, folder),
                                   accelerometer_trusted(trusted, readings))
    return _write_parquet_zone(spark, "machine_learning_curated", out)


def machine_learning_curated_consented_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the machine-learning zone from trusted trainer readings only."""
    trusted, readings = _trusted_inputs(spark, folder)
    trainer = step_trainer_trusted(inputs.step_trainer_landing(spark, folder),
                                   customer_curated(trusted, readings, customers_only=True))
    out = machine_learning_curated(trainer, accelerometer_trusted(trusted, readings))
    return _write_parquet_zone(spark, "machine_learning_curated_consented", out)


def consent_filter_callable_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landing customers kept by the research-consent rule given as a Python function of the record."""
    return consent_filter(inputs.customer_landing(spark, folder))


def lake_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five zones in dependency order, each reading the written earlier zones; report counts."""
    customers = inputs.customer_landing(spark, folder)
    readings = inputs.accelerometer_landing(spark, folder)
    trainer = inputs.step_trainer_landing(spark, folder)
    trusted = _write_json_zone(spark, "customer_trusted", customer_trusted(customers))
    acc_trusted = _write_parquet_zone(spark, "accelerometer_trusted", accelerometer_trusted(trusted, readings))
    curated = _write_parquet_zone(spark, "customer_curated", customer_curated(trusted, readings))
    trainer_trusted = _write_parquet_zone(spark, "step_trainer_trusted", step_trainer_trusted(trainer, curated))
    ml = _write_parquet_zone(spark, "machine_learning_curated", machine_learning_curated(trainer, acc_trusted))
    report = row_count_report([("customer_trusted", trusted), ("accelerometer_trusted", acc_trusted),
                               ("customer_curated", curated), ("step_trainer_trusted", trainer_trusted),
                               ("machine_learning_curated", ml)])
    return report.select(F.col("table_name").alias("zone_table"), "row_count")
