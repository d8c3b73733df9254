"""Erasure of customers who withdrew their research consent from every zone of the lake.

Each zone is rewritten without the erased rows and published when complete, so a rewrite that fails leaves
its zone as it was. Purging again finds nothing more, so a purge that stopped half-way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.text import email_key
from riverbed.plans.customers import customer_latest
from riverbed.plans.lake import lake_refresh_job, zone_store
from riverbed.session import materialize
from riverbed.sinks.tables import TableStore

#: Zones that hold customers, with their formats, and zones that hold readings of their devices.
CUSTOMER_ZONES = {"customer_trusted": "json", "accelerometer_trusted": "parquet", "customer_curated": "parquet"}
DEVICE_ZONES = ["step_trainer_trusted", "machine_learning_curated"]


def withdrawn_customers(customers: DataFrame) -> DataFrame:
    """``email_key`` of customers whose current record lacks the research consent that another record gave."""
    current = customer_latest(customers).where("coalesce(shareWithResearchAsOfDate, 0) <= 0").select("email_key")
    return customers.where("shareWithResearchAsOfDate > 0").select(email_key("email").alias("email_key")).distinct().join(current, "email_key")


def erase_withdrawn(store: TableStore, customers: DataFrame) -> DataFrame:
    """Purge all five zones; returns ``zone_table, rows_before, rows_removed, rows_after``.

    A device's readings stay as long as a customer left in the curated zone has it too.
    """
    gone = materialize(withdrawn_customers(customers), "erasure")
    counts = []

    def purge(zone: str, key, erased: DataFrame, fmt: str = "parquet") -> DataFrame:
        held = store.read(zone)
        kept = held.join(erased.toDF("__erased"), key == F.col("__erased"), "left_anti")
        before, left = held.count(), store.replace(zone, kept, fmt=fmt)
        counts.append((zone, before, before - left.count(), left.count()))
        return left

    for zone, fmt in CUSTOMER_ZONES.items():
        curated = purge(zone, email_key("email"), gone, fmt)
    devices = customers.join(gone, email_key(customers["email"]) == gone["email_key"], "left_semi").select("serialNumber").distinct()
    devices = materialize(devices.join(curated.select("serialNumber").distinct(), "serialNumber", "left_anti"), "erasure")
    for zone in DEVICE_ZONES:
        purge(zone, F.col("serialNumber"), devices)
    return store.spark.createDataFrame(counts, "zone_table string, rows_before long, rows_removed long, rows_after long")


def consent_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the lake's zones from the landing tables, then erase withdrawn customers from them."""
    lake_refresh_job(spark, folder)
    return erase_withdrawn(zone_store(spark), inputs.customer_landing(spark, folder))
