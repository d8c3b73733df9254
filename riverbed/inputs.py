"""Readers for the input tables, kept as Parquet files named ``<table>.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def listen_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per logged user action of the music app (typed copy of the daily JSON log files)."""
    return read_table(spark, folder, "listen_log")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per song file of the catalog."""
    return read_table(spark, folder, "song_catalog")


def customer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records as exported to the landing zone."""
    return read_table(spark, folder, "customer_landing")


def accelerometer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Phone accelerometer readings as landed."""
    return read_table(spark, folder, "accelerometer_landing")


def step_trainer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Step-trainer device readings as landed."""
    return read_table(spark, folder, "step_trainer_landing")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the raw landing files: ``path, line_no, landed_at, line``."""
    return read_table(spark, folder, "landing_lines")


def json_path_map(spark: SparkSession, folder: str) -> DataFrame:
    """Column-to-JSON-path mapping for staging: ``target_table, position, column_name, json_path``."""
    return read_table(spark, folder, "json_path_map")
