"""Everything the lake holds about each customer, to answer requests to see one's own data.

A customer's data are all customer records under the same email, the phone readings of that email, and the
readings of every device on any of the records. Consent plays no part. A device that several customers
registered belongs to each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.text import email_key
from riverbed.operators.keyed import clustered
from riverbed.session import job_dir
from riverbed.sinks.tables import TableStore

#: The time column of each source table.
TIMES = {"customer_landing": "lastUpdateDate", "accelerometer_landing": "timeStamp", "step_trainer_landing": "sensorReadingTime"}


def held_rows(customers: DataFrame, readings: DataFrame, trainer: DataFrame) -> dict[str, DataFrame]:
    """Per source table, its rows with the ``email_key`` of the customer they belong to, repeats kept.

    Several records of a customer don't multiply readings. Records without an email name no customer.
    """
    records = customers.withColumn("email_key", email_key("email")).where("email_key is not null")
    owners = records.select("email_key", "serialNumber").distinct()
    return {"customer_landing": records,
            "accelerometer_landing": readings.withColumn("email_key", email_key("user")).join(owners, "email_key", "left_semi"),
            "step_trainer_landing": trainer.join(owners, "serialNumber")}


def export_held_rows(store: TableStore, held: dict[str, DataFrame]) -> DataFrame:
    """Replace the export of each source table and return what was found per customer and table.

    Files are arranged by customer, so ``store.read(table).where(email_key = ...)`` skips nearly all of them;
    a customer with very many readings is spread over several.
    """
    found = []
    for name, rows in held.items():
        written = store.replace(name, clustered(rows, ["email_key"], [TIMES[name]]))
        found.append(written.groupBy("email_key").agg(F.count(F.lit(1)).alias("rows_held"), F.min(TIMES[name]).alias("first_time"),
                                                      F.max(TIMES[name]).alias("last_time"))
                     .select("email_key", F.lit(name).alias("source_table"), "rows_held", "first_time", "last_time"))
    return reduce(DataFrame.unionByName, found)


def subject_access_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, job_dir(spark, "subject_access"))


def subject_access_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each customer's data, readable one customer at a time, and list what is held."""
    return export_held_rows(subject_access_store(spark), held_rows(
        inputs.customer_landing(spark, folder), inputs.accelerometer_landing(spark, folder), inputs.step_trainer_landing(spark, folder)))
