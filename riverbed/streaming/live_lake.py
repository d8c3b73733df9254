"""The sensor lake kept current while customers and both sensor feeds arrive in any order.

Every zone is a stream that appends to the zone's files, fed by the landed files and by the zones before it.
Rows only ever enter a zone: a reading is admitted by the customer records that match it, whichever comes
first. So the joins are inner joins of two streams, whose state keeps what has arrived on either side. A new
row meets the earlier ones there, and no run reads earlier input again.

The state grows with the landed readings. Keep it on the executors' disks with RocksDB, as
``riverbed.session.build_session`` sets it, and choose ``spark.sql.shuffle.partitions`` before the first run:
a stream keeps its number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.plans.lake import CUSTOMER_COLS, READING_COLS, TRAINER_COLS, customer_trusted
from riverbed.streaming.incremental import append_available, state_root, table_stream

#: The readings of one key are dealt over so many partitions of a join's state.
SHARES = 8
ZONES = ["customer_trusted", "accelerometer_trusted", "customer_curated", "step_trainer_trusted", "machine_learning_curated"]


def join_in_shares(readings: DataFrame, others: DataFrame, on: Column) -> DataFrame:
    """Inner join of two streams in which one key may hold much of ``readings``.

    The readings of a key are split into shares by their contents; each of the far fewer ``others`` goes to every share.
    """
    readings = readings.withColumn("__share", F.pmod(F.xxhash64(*readings.columns), F.lit(SHARES)).cast("int"))
    others = others.withColumn("__of_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return readings.join(others, on & (F.col("__share") == F.col("__of_share"))).drop("__share", "__of_share")


def trainer_readings_with(trainer: DataFrame, column: str, admitted: DataFrame, admitted_column: str) -> DataFrame:
    """Trainer readings whose ``column`` equals a value of ``admitted_column``; each reading enters once."""
    values = admitted.select(F.col(admitted_column).alias("__value")).where("__value is not null").dropDuplicates()
    return join_in_shares(trainer.select(*TRAINER_COLS), values, F.col(column) == F.col("__value")).select(*TRAINER_COLS)


def refresh_zones(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Admit everything that has landed in ``folder`` since the last run; returns the five zones by name.

    The zones hold the rows that a full refresh of the lake would write for all input so far, repeats kept.
    """
    root = state_root(spark, "live_lake", folder)
    landed = lambda name: table_stream(spark, folder, name)

    def extend(zone: str, rows: DataFrame) -> DataFrame:
        append_available(rows, f"{root}/{zone}", f"{root}/checkpoints/{zone}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{zone}")

    def arriving(zone: DataFrame, name: str) -> DataFrame:
        return spark.readStream.schema(zone.schema).parquet(f"{root}/{name}")

    zones = {"customer_trusted": extend("customer_trusted", customer_trusted(landed("customer_landing")))}
    trusted = arriving(zones["customer_trusted"], "customer_trusted")
    readings = landed("accelerometer_landing").select(*READING_COLS)
    zones["accelerometer_trusted"] = extend("accelerometer_trusted", join_in_shares(readings, trusted, F.col("user") == F.col("email"))
                                            .select(*CUSTOMER_COLS, *READING_COLS))
    admitted = lambda: arriving(zones["accelerometer_trusted"], "accelerometer_trusted")
    # Curated customers have one row per trusted reading, with the same columns.
    zones["customer_curated"] = extend("customer_curated", admitted())
    curated = arriving(zones["customer_curated"], "customer_curated")
    zones["step_trainer_trusted"] = extend("step_trainer_trusted", trainer_readings_with(
        landed("step_trainer_landing"), "serialNumber", curated, "serialNumber"))
    zones["machine_learning_curated"] = extend("machine_learning_curated", trainer_readings_with(
        landed("step_trainer_landing"), "sensorReadingTime", admitted(), "timeStamp"))
    return zones


def lake_live_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the five zones up to date with what has landed; rows per zone and device serial number."""
    zones = refresh_zones(spark, folder)
    counts = [zones[z].groupBy("serialNumber").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(z).alias("zone_table"), "serialNumber", "row_count") for z in ZONES]
    report = counts[0]
    for more in counts[1:]:
        report = report.union(more)
    return report
